"""keep_first against a brute-force choice on random rows, NULL keys and values included."""

from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.operators.dedup import keep_first

small_text = st.one_of(st.none(), st.sampled_from(["", "a", "b", "B", " a", "ä"]))
small_int = st.one_of(st.none(), st.integers(-3, 3))
rows = st.lists(st.tuples(small_text, small_text, small_int), min_size=1, max_size=40)


def brute_force(data):
    best = {}
    for k, a, n in data:
        rank = (a is None, a or "", n is None, n or 0)
        if k not in best or rank < best[k][0]:
            best[k] = (rank, (k, a, n))
    return sorted((v[1] for v in best.values()), key=repr)


@settings(max_examples=12, deadline=None)
@given(rows, st.integers(1, 5))
def test_keep_first_matches_brute_force(spark, data, partitions):
    df = spark.createDataFrame(data, "k string, a string, n int").repartition(partitions)
    got = sorted((tuple(r) for r in keep_first(df, ["k"]).collect()), key=repr)
    assert got == brute_force(data)
