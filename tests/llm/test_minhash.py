import random
import re
from statistics import mean

from pyspark.sql import functions as F

from orderlake.llm.minhash import add_fingerprints, likeness

SCHEMA = "doc_id int, text string, other string, fingerprint int"


def shingles(text, size=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def test_likeness_is_close_to_the_share_of_common_shingles(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice((3, 20, 60, 300, 2000)))]
        cut, other = rng.randrange(len(words) + 1), [f"v{rng.randrange(10**6)}" for _ in range(20)]
        rows.append((i, " ".join(words), "\t ".join(words[:cut] + other), None))
    marked = add_fingerprints(spark.createDataFrame(rows, SCHEMA).drop("fingerprint"), {"a": "text", "b": "other"})
    near = {r.doc_id: r.near for r in marked.select("doc_id", likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    errors = []
    for i, text, other, _ in rows:
        a, b = shingles(text), shingles(other)
        errors.append(near[i] - len(a & b) / len(a | b))
    assert abs(mean(errors)) < 0.01
    assert mean(e * e for e in errors) ** 0.5 < 0.04
    assert max(map(abs, errors)) < 0.2


def test_odd_texts_have_defined_fingerprints(spark):
    long = " ".join(map(str, range(200_000)))
    rows = [(1, None, "", 1), (2, " \n", None, 1), (3, "one", " one ", 2), (3, "one", "one two", 3), (4, "é 🙂 a b c d", "é 🙂 a b c d", 4), (None, long, long + " x", 5)]
    got = add_fingerprints(spark.createDataFrame(rows, SCHEMA), {"print": "text", "other_print": "other"})
    assert got.columns == ["doc_id", "text", "other", "fingerprint", "print", "other_print"]
    marks = [(r.print, r.other_print, r.near) for r in got.withColumn("near", likeness(F.col("print"), F.col("other_print"))).collect()]
    assert {len(m) for a, b, _ in marks for m in (a, b)} == {256}
    assert [a == b for a, b, _ in marks[:5]] == [True, True, True, False, True]
    assert marks[0][0] == marks[1][0] != marks[2][0] == marks[3][0]
    assert [near for _, _, near in marks[:3]] == [1.0] * 3 and marks[3][2] < 0.05 and marks[5][2] > 0.95
    assert add_fingerprints(got.limit(0), {"again": "text"}).count() == 0


def test_fingerprints_need_no_python_worker(spark):
    df = add_fingerprints(spark.createDataFrame([(1, "a", "b", 1)], SCHEMA), {"print": "text"})
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
