"""SimHash near-deduplication with deletion-variant signatures.

A fingerprint of 64 bits is cut into so few segments that two fingerprints within
the allowed distance must agree in one segment but for at most one bit. Each
segment is indexed once as it is and once per bit with that bit masked. An equality
join on these variants then finds every candidate, and a bit count verifies it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.tables import plain, stored


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the lower-cased word shingles; 0 for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    grams = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, 42) for g in grams), ">u8", len(words) - size + 1)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long with the 64 bits) of every row; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], names)

    rows = plain(docs, id_col, text_col)
    names = ["doc_id", "fingerprint"]
    return rows.mapInArrow(hashed, rows.select("doc_id", F.lit(0).cast("long").alias("fingerprint")).schema)


def _segments(distance: int) -> list[tuple[int, int]]:
    """Start and width of the segments: the fewest of which one must differ in at most one bit."""
    count = distance // 2 + 1
    ends = [64 * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(ends, ends[1:])]


def _balls(fps: DataFrame, radius: int) -> DataFrame:
    """Every value within ``radius`` flipped bits of each fingerprint, as ``fingerprint`` and ``near``."""
    near = fps.select("fingerprint", F.col("fingerprint").alias("near"), F.lit(-1).alias("last"))
    balls = near
    for _ in range(radius):
        bits = F.explode(F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: i > F.col("last"))).alias("bit")
        near = near.select("fingerprint", "near", bits).select(
            "fingerprint", F.expr("near ^ shiftleft(1L, bit)").alias("near"), F.col("bit").alias("last")
        )
        balls = balls.union(near)
    return balls.select("fingerprint", "near")


def near_links(fps: DataFrame, distance: int = 4, crowd: int = 4096) -> DataFrame:
    """Edges ``a``, ``b`` that join all distinct ``fingerprint`` values within ``distance`` bits.

    A segment value that more than ``crowd`` fingerprints share would pair each of them
    with all others. Fingerprints with such a value, or one bit away from it, are joined
    through the points halfway between them: two that lie within ``distance`` bits share
    a value at most half as far from both. That takes a fixed number of rows each,
    however many there are, and links the same components. It needs an even distance; an
    odd one is handled by the pairs alone.
    """
    segments = _segments(distance)
    parts = F.array(*[
        F.struct(F.lit(i).alias("segment"), F.expr(f"shiftrightunsigned(fingerprint, {start}) & {(1 << width) - 1}L").alias("value"),
                 F.lit(width).alias("width"))
        for i, (start, width) in enumerate(segments)
    ])
    cut = fps.select("fingerprint", F.inline(parts))
    bits = F.expr("transform(sequence(0, width - 1), i -> shiftleft(1L, i))")
    crowded = stored(cut.groupBy("segment", "value", "width").count().where(F.col("count") > crowd), "crowded-segments")
    halfway = None
    if distance % 2 == 0 and not crowded.isEmpty():
        around = crowded.select("segment", F.explode(F.concat(F.array("value"), F.transform(bits, lambda b: F.col("value").bitwiseXOR(b)))).alias("value"))
        dense = cut.join(around.distinct(), ["segment", "value"], "left_semi").select("fingerprint").distinct()
        balls = _balls(dense, distance // 2)
        hubs = stored(balls.groupBy("near").agg(F.min("fingerprint").alias("hub")), "halfway-points")
        halfway = balls.join(hubs.hint("merge"), "near").where("fingerprint <> hub").select(F.col("fingerprint").alias("a"), F.col("hub").alias("b"))
        cut = cut.join(crowded, ["segment", "value"], "left_anti")
    masked = cut.select("fingerprint", "segment", "value", F.explode(bits).alias("bit"))
    off = masked.where("value & bit = 0").select("segment", "value", "bit", F.col("fingerprint").alias("a"))
    on = masked.where("value & bit <> 0").select("segment", F.expr("value ^ bit").alias("value"), "bit", F.col("fingerprint").alias("b"))
    close = F.expr(f"bit_count(a ^ b) <= {distance}")
    # Spark judges exploded rows by the small table that they come from and would send them all through the driver.
    links = off.join(on.hint("merge"), ["segment", "value", "bit"]).where(close).select("a", "b")
    same = cut.select("segment", "value", F.col("fingerprint").alias("a"))
    links = links.union(
        same.join(same.withColumnRenamed("a", "b").hint("merge"), ["segment", "value"]).where("a < b").where(close).select("a", "b")
    )
    return (links if halfway is None else links.union(halfway)).distinct()


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4, crowd: int = 4096
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id that
    can be reached. Texts without words, null ones too, have fingerprint 0 and link like
    any other. Repeated rows come out as often as they come in. Null ids are never a
    component's id unless it has no other. An empty table gives an empty result.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = connected_components(near_links(nodes.select("fingerprint"), distance, crowd))
    rooted = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    rooted = stored(rooted, "fingerprint-roots")
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(ids, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """One row of ``docs`` for each group of near copies: the one with the smallest id."""
    groups = near_copies(docs, id_col, text_col, shingle, distance)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__kept")).distinct()
    return docs.join(kept, docs[f"`{id_col}`"].eqNullSafe(kept["__kept"]), "left_semi")
