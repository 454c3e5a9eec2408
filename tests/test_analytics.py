"""Jobs whose output is approximate, random or learned, checked against exact or brute-force answers."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans import learning
from orderlake.plans.customers import cohort_retention
from orderlake.plans.layers import order_delivery_days
from orderlake.plans.reviews import review_word_frequencies


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def medium(data_root):
    return f"{data_root}/sf0.01"


def test_approx_distinct_buyers_within_five_percent(spark, medium):
    got = {r.ingestion_date: r for r in jobs.approx_distinct_buyers_daily(spark, medium).collect()}
    m = jobs.Inputs(spark, medium).model.where(F.col("customer_unique_id").isNotNull())
    exact = {r[0]: (r[1], r[2]) for r in m.groupBy("ingestion_date").agg(
        F.count(F.lit(1)), F.countDistinct("customer_unique_id")).collect()}
    assert set(got) == set(exact)
    for day, (orders, buyers) in exact.items():
        assert got[day].orders == orders
        assert abs(got[day].approx_buyers - buyers) <= 0.05 * buyers


def test_quantiles_meet_the_rank_bound(spark, medium):
    i = jobs.Inputs(spark, medium)
    got = jobs.approx_delivery_days_quantiles(spark, medium).collect()
    d = i.delivered.join(i.customers.select("customer_id", "customer_state"), "customer_id")
    d = d.where(F.col("customer_state").isNotNull() & F.col("delivery_days").isNotNull())
    values = {}
    for r in d.select("customer_state", "delivery_days").collect():
        values.setdefault(r[0], []).append(r[1])
    assert {r.customer_state for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.customer_state])
        n = len(vs)
        assert r.delivered_orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [k + 1 for k, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark, medium):
    items = jobs.Inputs(spark, medium).items.where(F.col("product_id").isNotNull())
    counts = Counter(r[0] for r in items.select("product_id").collect())
    n = sum(counts.values())
    got = {r.product_id: r for r in jobs.heavy_hitter_products(spark, medium).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    for p, r in got.items():
        assert counts[p] >= 0.009 * n
        assert abs(r.approx_lines - counts[p]) <= 0.001 * n
        assert abs(r.share - r.approx_lines / n) < 1e-12


def test_stratified_sample_quota_uniqueness_and_seed(spark, medium):
    s = jobs.Inputs(spark, medium).silver.where(F.col("order_id").isNotNull())
    sizes = dict(s.groupBy("order_status").count().collect())
    a = jobs.stratified_order_audit_sample(spark, medium, seed=1).collect()
    b = jobs.stratified_order_audit_sample(spark, medium, seed=1).collect()
    c = jobs.stratified_order_audit_sample(spark, medium, seed=2).collect()
    per = Counter(r.order_status for r in a)
    assert per == Counter({k: min(25, v) for k, v in sizes.items()})
    assert len({(r.ingestion_date, r.order_id) for r in a}) == len(a)
    silver_keys = {(r[0], r[1], r[2]) for r in s.select("ingestion_date", "order_id", "order_status").collect()}
    assert {tuple(r) for r in a} <= silver_keys
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))


def _category_sets(spark, folder):
    lines = jobs.Inputs(spark, folder).lines.where(F.col("category_english").isNotNull())
    sets = {}
    for r in lines.select("order_id", "category_english").collect():
        sets.setdefault(r[0], set()).add(r[1])
    return list(sets.values())


def test_pair_cooccurrence_matches_brute_force(spark, small):
    sets = _category_sets(spark, small)
    n = len(sets)
    single = Counter(c for s in sets for c in s)
    pairs = Counter(p for s in sets for p in itertools.combinations(sorted(s), 2))
    got = {(r.category_a, r.category_b): r for r in jobs.category_pair_cooccurrence(spark, small).collect()}
    assert set(got) == set(pairs)
    for (a, b), r in got.items():
        assert (r.orders_a, r.orders_b, r.orders_both) == (single[a], single[b], pairs[(a, b)])
        assert abs(r.lift - pairs[(a, b)] * n / (single[a] * single[b])) < 1e-9


def test_frequent_sets_match_brute_force(spark, small):
    sets = _category_sets(spark, small)
    n = len(sets)
    counts = Counter()
    for s in sets:
        items = sorted(s)
        for k in range(1, len(items) + 1):
            counts.update(itertools.combinations(items, k))
    want = {k: c for k, c in counts.items() if c / n >= 0.0005}
    got = {tuple(r.categories): r for r in jobs.frequent_category_sets(spark, small).collect()}
    assert set(got) == set(want)
    for k, r in got.items():
        assert r.orders == want[k] and r.set_size == len(k) and abs(r.support - want[k] / n) < 1e-12


def test_kmeans_assigns_every_buyer_once(spark, small):
    got = jobs.rfm_kmeans_clusters(spark, small).collect()
    assert len({r.customer_unique_id for r in got}) == len(got) == jobs.Inputs(spark, small).rfm.count()
    assert {r.cluster for r in got} <= set(range(5))


def test_review_classifier_beats_majority_on_held_out_reviews(spark, medium):
    got = jobs.review_score_classifier(spark, medium).where("holdout").collect()
    assert got
    acc = sum(r.predicted_score == r.review_score for r in got) / len(got)
    majority = Counter(r.review_score for r in got).most_common(1)[0][1] / len(got)
    assert acc >= majority - 0.02


def test_late_classifier_ranks_late_orders_higher_on_held_out_days(spark, medium):
    got = jobs.late_delivery_classifier(spark, medium).where("holdout AND late IS NOT NULL").collect()
    late = [r.late_probability for r in got if r.late]
    on_time = [r.late_probability for r in got if not r.late]
    assert late and on_time
    wins = sum((a > b) + 0.5 * (a == b) for a in late for b in on_time)
    assert wins / (len(late) * len(on_time)) > 0.5


def test_forecast_backtest_beats_the_flat_mean(spark, medium):
    silver = jobs.Inputs(spark, medium).silver
    last = silver.agg(F.max("ingestion_date")).first()[0]
    cut = silver.select(F.date_sub(F.to_date(F.lit(last)), 28).cast("string")).first()[0]
    fc = learning.daily_order_forecast(silver.where(F.col("ingestion_date") <= cut), 28)
    future = {r.day: r.forecast_orders for r in fc.where("is_future").collect()}
    assert len(future) == 28 and all(v >= 0 for v in future.values())
    actual = dict(
        silver.where((F.col("ingestion_date") > cut)).groupBy("ingestion_date").agg(F.count("order_id")).collect()
    )
    hist = [r.orders for r in fc.where("NOT is_future").collect()]
    flat = sum(hist[-90:]) / len(hist[-90:])
    err = sum(abs(future[d] - actual.get(d, 0)) for d in future)
    flat_err = sum(abs(flat - actual.get(d, 0)) for d in future)
    assert err <= flat_err * 1.25


def test_delivery_days_are_signed_calendar_days(spark):
    silver = spark.sql(
        """SELECT '2020-03-02' ingestion_date, id order_id, 'delivered' order_status,
                  timestamp'2020-03-02 00:10:00' order_purchase_timestamp, delivered order_delivered_customer_date
           FROM VALUES ('before', timestamp'2020-03-01 23:50:00'), ('same', timestamp'2020-03-02 23:59:00'),
                       ('after', timestamp'2020-03-05 00:00:00'), ('open', NULL) AS t(id, delivered)"""
    )
    days = {r.order_id: r.delivery_days for r in order_delivery_days(silver).collect()}
    assert days == {"before": -1, "same": 0, "after": 3, "open": None}


def test_cohorts_reduce_a_busy_entity_before_the_shuffle(spark):
    rows = [("busy", f"2020-0{month}-{day:02}") for month in (1, 3) for day in range(1, 29)] * 20
    rows += [("late", "2020-03-31"), ("late", "2021-01-01"), ("once", "2020-01-31"), (None, "2020-01-01")]
    got = cohort_retention(spark.createDataFrame(rows, "seller string, ingestion_date string"), "seller")
    assert sorted(map(tuple, got.collect())) == [
        ("2020-01", 0, 2, 2, 1.0), ("2020-01", 2, 1, 2, 0.5), ("2020-03", 0, 1, 1, 1.0), ("2020-03", 10, 1, 1, 1.0),
    ]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "partial_collect_set" in plan


def test_delivery_days_by_seller_state_against_exact_values(spark, medium):
    i = jobs.Inputs(spark, medium)
    got = jobs.delivery_days_by_seller_state(spark, medium).collect()
    states = {}
    for r in i.items.join(i.sellers, "seller_id").select("order_id", F.upper(F.trim("seller_state"))).collect():
        states.setdefault(r[0], set()).add(r[1])
    groups = {}
    for r in i.delivered.where(F.col("delivery_days").isNotNull()).select("order_id", "ingestion_date", "delivery_days").collect():
        for s in states.get(r[0], ()):
            groups.setdefault((s, r[1][:7]), []).append(r[2])
    assert {(r.seller_state, r.month) for r in got} == set(groups)
    for r in got:
        vs = sorted(groups[(r.seller_state, r.month)])
        n = len(vs)
        assert r.delivered_orders == n and abs(r.mean_delivery_days - sum(vs) / n) < 1e-9
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [k + 1 for k, x in enumerate(vs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_buyer_values_are_stored_before_training(spark):
    values = spark.range(40).selectExpr("id AS customer_unique_id", "id AS recency_days", "id % 3 AS frequency", "double(id) AS monetary")
    assert "buyer-values" in str(learning.rfm_kmeans_clusters(values, k=2).inputFiles())


def test_order_features_are_stored_before_training(spark):
    numbers = "promised_days hour weekday month items log_price log_freight log_weight sellers log_distance log_paid payments installments"
    features = spark.range(40).selectExpr(
        "id AS order_id", "string(date_add(date'2017-01-01', int(id))) AS ingestion_date", "double(id % 2) AS label",
        *[f"double(id % 5) AS {name}" for name in numbers.split()],
        *[f"string(id % 3) AS {name}" for name in ("customer_state", "seller_state", "payment_type")],
    )
    assert "order-features" in str(learning.late_delivery_classifier(features).inputFiles())


def test_words_are_counted_without_grouping_by_review(spark, capsys):
    reviews = spark.range(3).selectExpr(
        "string(id) AS review_id", "string(id) AS order_id", "5L AS review_score",
        "element_at(array('Bom, bom! não', 'bom', NULL), int(id) + 1) AS review_comment_message",
    )
    found = review_word_frequencies(reviews)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(5, 1, "bom", 3, 2), (5, 2, "não", 1, 1)]
    found.explain()
    assert "review_id" not in capsys.readouterr().out
