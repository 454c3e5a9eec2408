"""Exact deduplication with a two-pass Bloom filter.

The first pass counts how often each bit of a Bloom filter is hit and keeps the
bits hit twice or more. The second pass tests every document against them: one
that misses any of its bits has no copy and passes straight through. Only the
others are shuffled, and grouping them by digest settles each case exactly, so a
crowded filter costs time and never changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import BLANKS, plain, stored

#: A block is one bitmap of Spark's bitmap functions: 32,768 bits in 4 KB.
BLOCK_BITS = 32768
HASHES = 4


def _bits(digest: Column) -> list[Column]:
    """The positions of a digest inside its block: independent 15-bit slices of one hash."""
    h = F.xxhash64(digest, F.lit(1))
    return [F.shiftrightunsigned(h, 15 * i).bitwiseAND(BLOCK_BITS - 1) for i in range(HASHES)]


def _is_set(bitmap: Column, bit: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte.cast("long"), (bit % 8).cast("int")) == 1


def repeated_bits(digests: DataFrame, blocks: int) -> DataFrame:
    """One bitmap per block with the bits that two or more of the ``digest`` values hit."""
    hits = digests.select(
        F.pmod(F.xxhash64("digest"), F.lit(blocks)).alias("block"),
        F.explode(F.array_distinct(F.array(*_bits(F.col("digest"))))).alias("bit"),
    )
    twice = hits.groupBy("block", "bit").count().where("count > 1")
    return twice.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bitmap"))


def mark_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits_per_row: int = 16, max_blocks: int = 32768
) -> DataFrame:
    """Group documents whose texts are equal once all ASCII white space is deleted.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and the input row as ``document``. Of equal texts the longest
    original stays (most code points), then the smallest id. The filter takes
    ``bits_per_row`` bits a row up to ``max_blocks`` blocks of 4 KB, which bounds
    what is broadcast (128 MB).

    A null text counts as empty, and all empty texts are copies of each other. Rows
    that repeat both id and text are one document and come out once. A null id ranks
    after all others. An empty table gives an empty result.
    """
    squeezed = F.regexp_replace("text", f"{BLANKS}+", "")
    rows = plain(docs, id_col, text_col, keep_row=True).select(
        "doc_id", F.char_length("text").alias("size"), F.sha2(squeezed, 256).alias("digest"), "document"
    )
    blocks = min(max_blocks, docs.count() * bits_per_row // BLOCK_BITS + 1)
    crowded = stored(repeated_bits(rows.select("digest"), blocks), "repeated-bits")
    tested = rows.withColumn("block", F.pmod(F.xxhash64("digest"), F.lit(blocks))).join(
        F.broadcast(crowded), "block", "left"
    )
    suspect = F.col("bitmap").isNotNull()
    for bit in _bits(F.col("digest")):
        suspect = suspect & _is_set(F.col("bitmap"), bit)
    columns = ["doc_id", "size", "digest", "document"]
    tested = tested.withColumn("suspect", F.coalesce(suspect, F.lit(False)))

    alone = tested.where(~F.col("suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.col("digest").alias("text_sha256"), "document",
    )
    suspects = tested.where("suspect").select(columns)
    rank = F.struct((-F.col("size")).alias("size"), F.isnull("doc_id").alias("no_id"), F.col("doc_id"))
    groups = (
        suspects.select("digest", "doc_id", "size").distinct()
        .groupBy("digest").agg(F.min(rank).alias("first"), F.count(F.lit(1)).alias("group_size"))
        .select("digest", F.col("first.doc_id").alias("keep_id"), "group_size")
    )
    groups = stored(groups, "copy-groups")
    settled = suspects.dropDuplicates(["digest", "doc_id", "size"]).join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"), "document",
    )
    return alone.unionByName(settled)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``mark_copies`` keeps, with their columns unchanged."""
    return mark_copies(docs, id_col, text_col).where("kept").select("document.*")
