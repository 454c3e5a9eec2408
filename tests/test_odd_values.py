"""Days that cleansing empties, and odd letters, blanks and fractions of a second."""

import pytest
from pyspark.sql import functions as F

from orderlake.functions.text import fold_accents, tidy_text
from orderlake.functions.timestamps import hours_between
from orderlake.plans.reviews import review_words
from orderlake.schemas import SOURCE_SCHEMAS


def orders(spark, status):
    schema = SOURCE_SCHEMAS["shop_orders"]
    values = {"order_id": "a" * 32, "customer_id": "b" * 32, "order_status": status, "order_purchase_timestamp": "2017-11-24 10:00:00"}
    return spark.createDataFrame([tuple(values.get(f.name) for f in schema)], schema)


def test_letters_of_all_scripts_and_blanks(spark):
    row = spark.createDataFrame([("йά é́ñ", "  x　\n")], "a string, b string").select(fold_accents("a"), tidy_text("b")).first()
    assert tuple(row) == ("иα en", "x")


def test_words_are_split_before_lower_casing(spark):
    reviews = spark.createDataFrame([("r", "o", 5, "İstanbul, SIM")], "review_id string, order_id string, review_score int, review_comment_message string")
    assert [r.word for r in review_words(reviews).collect()] == ["i̇stanbul", "sim"]


def test_hours_keep_fractions_of_a_second(spark):
    times = spark.sql("SELECT TIMESTAMP_NTZ '2017-01-01 00:00:00.5' AS a, TIMESTAMP_NTZ '2017-01-01 00:00:02.3' AS b")
    assert times.select(hours_between(F.col("b"), F.col("a"))).first()[0] == pytest.approx(1.8 / 3600)
