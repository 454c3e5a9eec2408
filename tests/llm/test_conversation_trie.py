"""The conversations here are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from orderlake.llm.conversation_trie import conversation_trie
from orderlake.llm.radix_tree import RadixTree


def expected(conversations):
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    rows, below = {}, defaultdict(lambda: [0, 0, 0])
    for path in sorted(members, key=len, reverse=True):
        children, leaves, saved = below[path]
        leaves = leaves or 1
        saved += (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        ends = ",".join(str(c) for c in members[path] if len(conversations[c]) == len(path))
        parent = members[path[:-1]][0] if path else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows[members[path][0], len(path)] = (parent, len(members[path]), children, leaves, saved, digest)
        if path:
            for i, n in enumerate((1, leaves, saved)):
                below[path[:-1]][i] += n
    return rows


def found(df):
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in df.collect()}


@pytest.mark.parametrize("tree_bytes", [1, 400, 1 << 21])
def test_nodes_match_brute_force_however_the_paths_are_cut(spark, tree_bytes):
    rng = random.Random(7)
    conversations = {}
    for conv in range(-3, 300):
        length = rng.choice((0, 1, 2, 3, 5))
        conversations[conv] = [(rng.choice("ua"), rng.choice(("", "é", "ok", "x" * 300))) for _ in range(length)]
    for conv in range(300, 400):  # many copies, and one conversation that goes on
        conversations[conv] = [("u", "hello"), ("a", "hello")] + [("u", "more")] * (300 if conv == 350 else 0)
    rows = [(conv, i, *turn) for conv, turns in conversations.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert found(conversation_trie(turns, ids, tree_bytes=tree_bytes)) == expected(conversations)


def test_nulls_ties_and_clashing_columns(spark):
    rows = [
        (1, 2, "b", None, 0), (1, None, None, "first", 0), (1, 2, "a", "x", 0), (1, 2, "a", "x", 0),
        (2, 0, "", "first", 0), (None, 1, "a", "x", 0), (3, 0, "firs", "t", 0),
    ]
    turns = spark.createDataFrame(rows, "conv int, place int, who string, said string, conv_id int")
    got = found(conversation_trie(turns, None, "conv", "place", "who", "said"))
    assert got == expected({1: [("", "first"), ("a", "x"), ("a", "x"), ("b", "")], 2: [("", "first")], 3: [("firs", "t")]})
    assert found(conversation_trie(turns.limit(0), None, "conv", "place", "who", "said")) == {}


def test_radix_tree_lists_aligned_prefixes():
    rng = random.Random(3)
    keys = {bytes(rng.choice((0, 7, rng.randrange(256))) for _ in range(2 * rng.randrange(5))) for _ in range(3000)}
    tree, order = RadixTree(), list(keys)
    for key in order:
        tree[key] = len(key)
    listed, paths = [], []
    for parent, last, value in tree.aligned(2):
        paths.append(paths[parent] + last if parent >= 0 else b"")
        listed.append((paths[-1], value))
    prefixes = {key[:i] for key in keys for i in range(0, len(key) + 1, 2)}
    assert listed == [(p, len(p) if p in keys else None) for p in sorted(prefixes)]
