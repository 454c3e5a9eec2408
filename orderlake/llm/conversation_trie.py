"""The tree of shared conversation openings, with what each shared turn would save.

Every turn gets an id of 16 bytes, so a conversation is a byte string and those with the
same opening share a prefix. The distinct strings are sorted over the cluster. Each task puts
stretches of neighbours into adaptive radix trees and emits the nodes at whole turns.
Only the nodes on the edge of a stretch can recur in another one; their figures are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from orderlake.llm.radix_tree import RadixTree
from orderlake.llm.tables import stored
from orderlake.operators.ranking import ordered_positions

#: Bytes of a turn id: 12 of a hash of role and text, then the length of the text.
WIDTH = 16


def _turn_id(role: Column, text: Column) -> Column:
    """The id as hexadecimal digits."""
    told = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.left(F.md5(told), F.lit(24)), F.lpad(F.hex(F.octet_length(text)), 8, "0"))


def conversation_keys(
    turns: DataFrame, conversations: DataFrame | None, conv_col: str, turn_col: str, role_col: str, text_col: str
) -> DataFrame:
    """``conv`` and ``key``, the turn ids in order, of every conversation."""
    role, text = (F.coalesce(turns[f"`{c}`"], F.lit("")) for c in (role_col, text_col))
    turn = F.struct(turns[f"`{turn_col}`"].alias("turn"), role.alias("role"), _turn_id(role, text).alias("id"))
    rows = turns.select(turns[f"`{conv_col}`"].alias("conv"), turn.alias("turn"))
    if conversations is not None:
        without = F.lit(None).cast(rows.schema["turn"].dataType)
        rows = rows.union(conversations.select(conversations[f"`{conv_col}`"], without))
    ids = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["id"])
    return rows.where("conv is not null").groupBy("conv").agg(F.unhex(F.array_join(ids, "")).alias("key"))


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each whole path, sorted by path and conversation: its members and a digest of their ids."""
    rows = (row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("path", "conv"))))
    found: list[tuple] = []
    for _, members in groupby(rows, itemgetter(0)):
        first, count = next(members)[1], 1
        digest = hashlib.sha256(str(first).encode())
        for _, conv in members:
            digest.update(b",%d" % conv)
            count += 1
        found.append((first, count, digest.hexdigest()))
        if len(found) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["conv", "members", "ends"])
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["conv", "members", "ends"])


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    turns = range(0, min(len(a), len(b)), WIDTH)
    return next((i // WIDTH for i in turns if a[i : i + WIDTH] != b[i : i + WIDTH]), len(turns))


_COUNTS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = pa.schema(
    [("node", pa.binary()), ("parent", pa.binary()), ("on_edge", pa.bool_())]
    + [(name, pa.int64()) for name in ("depth", "conv_id", "parent_conv_id", *_COUNTS)]
    + [("ends_sha256", pa.string())]
)


def _nodes(paths: list[dict]) -> list[tuple]:
    """The tree nodes of a stretch of neighbouring paths, as rows of ``_NODE``.

    A node that the stretch before has too is counted there: here its own bytes and its
    place among its parent's children are left out, and so is the leaf that the path
    before was there, if the first path continues it.
    """
    tree, before, first = RadixTree(), paths[0]["prev_key"], paths[0]["key"]
    for path in paths:
        tree[path["key"]] = path["members"], path["conv"], path["ends"]
    seen = -1 if before is None else _shared(before, first)
    continued = before is not None and len(before) == seen * WIDTH
    parents, depths, sizes, hashes, values = [], [], [], [], []
    for parent, turn, value in tree.aligned(WIDTH):
        trail = hashes[parent].copy() if parent >= 0 else hashlib.md5()
        trail.update(turn)
        parents.append(parent)
        depths.append(depths[parent] + 1 if parent >= 0 else 0)
        sizes.append(int.from_bytes(turn[-4:], "big"))
        hashes.append(trail)
        values.append(value or (0, None, None))
    total = len(parents)
    convs, firsts = [v[0] for v in values], [v[1] for v in values]
    children, leaves, saved = [0] * total, [0] * total, [0] * total
    for i in range(total - 1, -1, -1):
        known = i <= seen
        leaves[i] += not children[i]
        children[i] -= i < seen
        saved[i] += (convs[i] - (not known)) * sizes[i]
        up = parents[i]
        if up >= 0:
            convs[up] += convs[i]
            leaves[up] += leaves[i]
            saved[up] += saved[i]
            children[up] += 1
            firsts[up] = firsts[i] if firsts[up] is None else min(firsts[up], firsts[i])
    edge, last = set(range(seen + 1)), total - 1
    while last >= 0:
        edge.add(last)
        last = parents[last]
    rows = []
    for i, up in enumerate(parents):
        owner = firsts[up] if up >= 0 and up not in edge else None
        rows.append((
            hashes[i].digest(), hashes[up].digest() if up >= 0 else None, i in edge, depths[i], firsts[i], owner, convs[i],
            children[i], leaves[i] - (continued and i <= seen), saved[i], values[i][2],
        ))
    return rows


def _trees(batches: Iterator[pa.RecordBatch], most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Build one tree for each stretch of paths, which ends once it holds ``most_bytes``."""

    def rows(stretch: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*_nodes(stretch)), _NODE.types)], schema=_NODE)

    stretch, held = [], 0
    for batch in batches:
        for path in batch.to_pylist():
            stretch.append(path)
            held += len(path["key"]) + WIDTH
            if held >= most_bytes:
                yield rows(stretch)
                stretch, held = [], 0
    if stretch:
        yield rows(stretch)


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    tree_bytes: int = 1 << 21,
) -> DataFrame:
    """One row for every distinct opening of a conversation, from the empty one to whole conversations.

    Conversations have whole-number ids. Turns are ordered by ``turn_col``, nulls first and ties by
    role; turns are equal if role and text are, where null counts as empty. Repeated
    rows are repeated turns. Turns without a conversation id are left out. ``conversations`` may
    list ids that have no turns; they end at the root. Without any conversation the result is empty.

    Returns ``conv_id`` (the smallest id that begins so), ``depth`` in turns, ``parent_conv_id`` (that of
    the opening one turn shorter), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    below, or itself), ``saved_tokens`` (bytes of text below that are stored once and not for every
    conversation) and ``ends_sha256``, a digest of the ids of conversations that end here.

    A task holds one tree of about ``tree_bytes`` of turn ids and, in turn, the ids of one conversation.
    """
    keys = stored(conversation_keys(turns, conversations, conv_col, turn_col, role_col, text_col), "conversation-keys")
    same = keys.select(F.unhex(F.md5("key")).alias("path"), F.col("conv").cast("long"))
    ends = same.repartition("path").sortWithinPartitions("path", "conv").mapInArrow(_ends, "conv long, members long, ends string")
    placed = ordered_positions(keys.join(ends, "conv"), [], ["key"], ["key"])
    stretches = placed.repartitionByRange("_pos").sortWithinPartitions("_pos").select("key", "prev_key", "conv", "members", "ends")
    nodes = stored(stretches.mapInArrow(lambda batches: _trees(batches, tree_bytes), from_arrow_schema(_NODE)), "trie-nodes")
    sums = [F.sum(c).alias(c) for c in _COUNTS]
    edge = nodes.where("on_edge").groupBy("node", "parent", "depth").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")
    )
    edge = stored(edge, "trie-edges")
    inner = nodes.where("not on_edge")
    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    below = inner.where("parent_conv_id is null").select(*edge.columns).union(edge)
    owners = edge.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = inner.where("parent_conv_id is not null").select(*columns).union(below.join(owners, "parent", "left").select(*columns))
    return found.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])
