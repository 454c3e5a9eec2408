import random

from pyspark.sql import functions as F

from orderlake.operators.dedup import keep_first
from orderlake.operators.ranking import ordered_positions, rank_by_value
from orderlake.operators.sampling import stratified_sample


def _rows(seed=5):
    # Made-up rows: one hot group holding most rows, small groups and a NULL group.
    rnd = random.Random(seed)
    rows = [("hot", rnd.randint(0, 500), f"id{k}", rnd.choice(["a", "b", None])) for k in range(3000)]
    rows += [(f"g{k % 40}", rnd.randint(0, 50), f"s{k}", rnd.choice(["a", "b"])) for k in range(400)]
    rows += [(None, k, f"n{k}", "c") for k in range(5)]
    return rows


def test_ordered_positions_match_brute_force_with_a_hot_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, t int, id string, v string")
    got = {r.id: r for r in ordered_positions(df, ["g"], ["t", "id"], ["v"], chunks=8).collect()}
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: (r[1], r[2]))
        for k, r in enumerate(members):
            g = got[r[2]]
            assert g._pos == k + 1
            assert g.prev_v == (members[k - 1][3] if k else None)
            assert g.next_v == (members[k + 1][3] if k + 1 < len(members) else None)


def test_hot_group_is_split_across_tasks(spark):
    df = spark.createDataFrame(_rows(), "g string, t int, id string, v string")
    pieces = df.repartitionByRange(8, "g", "t", "id").where(F.col("g") == "hot").select(F.spark_partition_id()).distinct()
    assert pieces.count() > 1


def test_rank_by_value_matches_sql_rank(spark):
    rnd = random.Random(3)
    vals = [(f"k{k}", float(rnd.choice([0, 1, 1, 2, 3.5, 10]) + (k % 7))) for k in range(2000)] + [("none", None)]
    df = spark.createDataFrame(vals, "k string, v double")
    got = {r.k: r.rank for r in rank_by_value(df, "v", "rank", buckets=16).collect()}
    for k, v in vals:
        want = None if v is None else 1 + sum(1 for _, x in vals if x is not None and x < v)
        assert got[k] == want
    desc = {r.k: r.r for r in rank_by_value(df, "v", "r", descending=True).collect()}
    assert all(desc[k] == 1 + sum(1 for _, x in vals if x is not None and x > v) for k, v in vals if v is not None)


def test_keep_first_nulls_last_and_descending(spark):
    df = spark.createDataFrame(
        [("a", None, 1), ("a", "x", 1), ("a", "y", 2), (None, "z", 5), (None, "w", 5)], "k string, s string, n int"
    )
    asc = {r.k: (r.s, r.n) for r in keep_first(df, ["k"], order=["s", "n"]).collect()}
    assert asc == {"a": ("x", 1), None: ("w", 5)}
    desc = {r.k: (r.s, r.n) for r in keep_first(df, ["k"], order=["n", "s"], descending=["n"]).collect()}
    assert desc == {"a": ("y", 2), None: ("w", 5)}


def test_stratified_sample_plan_limits_before_the_shuffle(spark):
    df = spark.range(10_000).select(F.when(F.col("id") % 100 == 0, "rare").otherwise("common").alias("s"), "id")
    out = stratified_sample(df, "s", ["id"], 25, seed=9)
    assert dict(out.groupBy("s").count().collect()) == {"rare": 25, "common": 25}
    assert "WindowGroupLimit" in out._jdf.queryExecution().executedPlan().toString()


def test_dedup_by_key_and_nonempty_days(spark):
    from orderlake.operators import dedup_by_key, nonempty_days

    df = spark.createDataFrame(
        [("2017-10-02", "a", "x"), ("2017-10-02", "a", None), ("2017-10-03", "b", "y")],
        "ingestion_date string, order_id string, v string",
    )
    kept = dedup_by_key(df, ["ingestion_date", "order_id"]).collect()
    assert sorted(map(tuple, kept)) == [("2017-10-02", "a", "x"), ("2017-10-03", "b", "y")]
    assert sorted(r[0] for r in nonempty_days(df).collect()) == ["2017-10-02", "2017-10-03"]
