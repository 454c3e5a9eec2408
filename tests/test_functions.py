import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.functions import delivery_days, haversine_km, parse_time, round_half_away, title_key, tidy_text


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2017-10-02 10:00:00", dt.datetime(2017, 10, 2, 10, 0, 0)),
        ("2017-10-02T10:00:00", dt.datetime(2017, 10, 2, 10, 0, 0)),
        ("  2017-10-02 10:00:00 ", dt.datetime(2017, 10, 2, 10, 0, 0)),
        ("2017-10-02", dt.datetime(2017, 10, 2)),
        ("2017-10-02 10:00:00.250", dt.datetime(2017, 10, 2, 10, 0, 0, 250000)),
        ("", None),
        ("not-a-date", None),
        ("02/10/2017 10:00:00", None),
        ("2017-02-30 10:00:00", None),
        ("0000-00-00 00:00:00", None),
        ("2017-10-02 25:00:00", None),
        ("2017-10-02+03:00", None),
        ("2017-10", None),
        (None, None),
    ],
)
def test_parse_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_time("t")).first()[0] == expected


def test_parse_rule_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("2017-10-15 00:30:00",)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert df.select(parse_time("t")).first()[0] == dt.datetime(2017, 10, 15, 0, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_delivery_days_counts_date_boundaries(spark):
    rows = [("2017-10-02 23:59:59", "2017-10-03 00:00:01", 1), ("2017-10-02 00:00:00", "2017-10-04 23:59:59", 2),
            ("2017-10-03 00:00:00", "2017-10-01 09:00:00", -2), ("2017-10-02 00:00:00", None, None)]
    df = spark.createDataFrame(rows, "p string, d string, want int")
    got = df.select(delivery_days(parse_time("d"), parse_time("p")).alias("g"), "want").collect()
    assert all(r.g == r.want for r in got)


def test_rounding_halves_go_away_from_zero(spark):
    df = spark.createDataFrame([(23, 40), (201, 200), (41, 40), (-23, 40)], "s int, n int")
    got = [r[0] for r in df.select(round_half_away(F.col("s") / F.col("n"), 2)).collect()]
    assert got == [0.58, 1.01, 1.03, -0.58]


def test_city_key_folds_case_accents_and_blanks(spark):
    df = spark.createDataFrame([("São Paulo",), ("SAO PAULO",), (" Sao Paulo ",), ("Ribeirão\tPreto",)], "c string")
    keys = [r[0] for r in df.select(title_key("c")).collect()]
    assert keys[:3] == ["sao paulo"] * 3
    assert keys[3] == "ribeirao\tpreto"


def test_tidy_text_trims_any_white_space_and_empties_to_null(spark):
    df = spark.createDataFrame([("\n  ótimo 👍 \t",), ("  \n",), (None,)], "m string")
    assert [r[0] for r in df.select(tidy_text("m")).collect()] == ["ótimo 👍", None, None]


def test_haversine_known_distance(spark):
    df = spark.createDataFrame([(-23.55, -46.63, -22.91, -43.17)], "a double, b double, c double, d double")
    km = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert 355 < km < 362
