"""Exact and near copies, compared with brute force over small made-up texts."""

import hashlib
import random
import re

import xxhash
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.exact_dedup import drop_copies, mark_copies
from orderlake.llm.simhash import drop_near_copies, near_copies, near_links

SCHEMA = "doc_id long, text string, kept string, digest int"


def squeeze(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def test_copies_match_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "a b", "ab", "a  b\t", " ab", "é x", "x" * 200_000, "x" * 199_999 + " x"]
    rows = [(i, rng.choice(texts) if i % 3 else f"only {i}", None, i) for i in range(400)]
    got = {r.doc_id: r for r in mark_copies(spark.createDataFrame(rows, SCHEMA)).drop("document").collect()}
    assert len(got) == len(rows)
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(squeeze(text), []).append((-len(text or ""), i))
    for i, text, *_ in rows:
        group = groups[squeeze(text)]
        digest = hashlib.sha256(squeeze(text).encode()).hexdigest()
        assert got[i][1:] == (min(group)[1], len(group), min(group)[1] == i, digest)


def test_a_crowded_filter_changes_nothing(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.expr("concat('t', id % 2000)").alias("text"))
    wide = mark_copies(docs).drop("document")
    assert wide.exceptAll(mark_copies(docs, bits_per_row=0).drop("document")).isEmpty()
    assert wide.where("kept").count() == 2000


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(5, "a", "k", 1), (5, "a", "k", 1), (None, "a ", None, 2), (7, "b", None, None)], SCHEMA)
    rows = sorted(mark_copies(docs).drop("document").collect(), key=lambda r: str(r.doc_id))
    assert [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows] == [(5, None, 2, False), (7, 7, 1, True), (None, None, 2, True)]
    assert drop_copies(docs).columns == docs.columns
    assert drop_copies(docs.limit(0)).count() == 0


def test_components_match_union_find(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(220)] + [(1000 + i, 1001 + i) for i in range(60)]
    edges += [(5000, 5001 + i) for i in range(200)]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    linked = {x for a, b in edges if a != b for x in (a, b)}
    assert got == {x: find(x) for x in linked}


def reference_fingerprint(text, k=4):
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode())
    grams = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, distance):
    nodes = list(prints)
    label = {i: i for i in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= distance:
                    label[a], changed = label[b], True
    return label


def test_near_copies_match_brute_force(spark):
    rng = random.Random(3)
    base = [f"W{rng.randrange(500)}" for _ in range(300)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE"), (4, "É é x y z"), (5, " \t ")]
    for i in range(6, 90):
        words = list(base) if i % 2 else [f"w{rng.randrange(500)}" for _ in range(rng.randrange(1, 40))]
        words[rng.randrange(len(words))] = f"new{i}"
        rows.append((i, " ".join(words)))
    prints = {i: reference_fingerprint(t) for i, t in rows}
    want = brute_components(prints, 4)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    got = near_copies(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == want
    assert sorted(r.doc_id for r in drop_near_copies(docs).collect()) == sorted(set(want.values()))
    assert drop_near_copies(docs.limit(0)).count() == 0


def test_exploded_fingerprints_are_never_broadcast(spark, capsys):
    near_links(spark.range(100).select(F.col("id").alias("fingerprint"))).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan


def test_crowded_segments_link_the_same_groups(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(3)]
    values = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(40)}
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    want = brute_components({v: v % 2**64 for (v,) in signed}, 4)
    for crowd in (4096, 5):
        links = near_links(spark.createDataFrame(signed, "fingerprint long"), 4, crowd)
        got = dict(map(tuple, connected_components(links).collect()))
        groups = {}
        for (v,) in signed:
            groups.setdefault(want[v], set()).add(v)
        found = {}
        for (v,) in signed:
            found.setdefault(got.get(v, v), set()).add(v)
        assert sorted(map(sorted, groups.values())) == sorted(map(sorted, found.values()))
