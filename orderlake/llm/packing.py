"""Best-fit packing of token sequences in bulk-synchronous rounds.

Each round sorts the waiting pieces and the gaps of all sequences by size, in ranges
over the cluster. Every range is swept once from large to small, and each piece takes
the smallest gap that still holds it and no other piece took. What a range can't match
itself is matched by rank with the gaps left in the ranges before it. Then the gaps
shrink and the next round begins.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.memory import remember
from orderlake.llm.tables import plain, stored, text_blocks
from orderlake.llm.tokens import word_encoder

#: Texts encoded at once, or fewer if they are long.
ENCODED_AT_ONCE = 1024


def token_pieces(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Token ids of each text and ``end_id``, cut into pieces of ``capacity`` only where they are longer.

    ``tokenizer`` is the path of a tokenizer file on every machine. Returns ``doc_id``,
    ``piece``, ``start``, ``length`` and ``ids_crc32``; with ``with_ids`` also ``ids``. A null
    text counts as empty and gives one piece that holds the end id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end, step = end_id.to_bytes(4, "little"), 4 * capacity
        for batch in (b.slice(*block) for b in batches for block in text_blocks(b["text"], ENCODED_AT_ONCE)):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), word_encoder(tokenizer).encode(batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            if with_ids:
                ends = np.cumsum([0, *map(len, columns[5])]) // 4
                ids = pa.array(np.frombuffer(b"".join(columns[5]), "<i4"))
                arrays[5] = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
            yield pa.RecordBatch.from_arrays(arrays[: 5 + with_ids], names[: 5 + with_ids])

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
    rows = plain(docs, id_col, text_col)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    return rows.mapInArrow(cut, schema + ", ids array<int>" * with_ids)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match pieces with gaps in one range, sorted from large to small; number what is left."""
    names = ["range", "item", "length", "sequence", "place"]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    part, waiting, gaps = TaskContext.get().partitionId(), 0, []
    remember(None)
    for batch in batches:
        rows = []
        for size, item, sequence in zip(*(batch[c].to_pylist() for c in ("size", "item", "sequence"))):
            if item is None:
                gaps.append(sequence)
            elif gaps:
                rows.append((part, item, size, gaps.pop(), None))
            else:
                rows.append((part, item, size, None, waiting))
                waiting += 1
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    if gaps:
        left = [(part, None, None, sequence, place) for place, sequence in enumerate(reversed(gaps))]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*left), kinds)], names)


def _hand_over(swept: DataFrame) -> DataFrame:
    """Which ranges' waiting pieces take which earlier ranges' gaps: a few rows for each range.

    ``range`` and places ``first`` to ``last`` of its waiting pieces take the gaps of range
    ``giver`` from place ``first + shift`` on. The nearest earlier range, with the smallest gaps, gives first.
    """
    left = swept.where("place is not null").groupBy("range").agg(F.count("item").alias("pieces"), F.count(F.when(F.isnull("item"), 1)).alias("gaps"))
    givers, flows = [], []
    for part, pieces, gaps in sorted(map(tuple, left.collect())):
        taken = 0
        while taken < pieces and givers:
            giver, used, free = givers.pop()
            count = min(free, pieces - taken)
            flows.append((part, taken, taken + count - 1, giver, used - taken))
            taken += count
            if count < free:
                givers.append((giver, used + count, free - count))
        if gaps:
            givers.append((part, 0, gaps))
    return swept.sparkSession.createDataFrame(flows, "range int, first long, last long, giver int, shift long")


def best_fit(items: DataFrame, capacity: int) -> DataFrame:
    """Assign each ``item`` (a unique long) with its ``length`` (1 to ``capacity``) to a sequence.

    Returns ``item``, ``sequence_id`` and ``offset``, where the items of a sequence lie without
    gaps. New sequences open only for items longer than every gap, as few as their total
    length and those over half the capacity need. When all items are short, a large gap
    takes several of them in a round, so the number of rounds stays small.
    """
    spark = items.sparkSession
    waiting, rooms, placed, opened = items.select("item", "length"), None, [], 0
    while True:
        room = rooms.agg(F.max("room")).first()[0] or 0 if rooms else 0
        long = F.col("length") > room
        total, large, longest, fitting, shortest = waiting.agg(
            F.sum(F.when(long, F.col("length"))), F.count(F.when(long & (F.col("length") * 2 > capacity), 1)),
            F.max("length"), F.max(F.when(~long, F.col("length"))), F.min("length"),
        ).first()
        if longest is None:
            break
        if total:
            new = max(-(-total // capacity), large)
            fresh = spark.range(opened, opened + new).select(F.col("id").alias("sequence"), F.lit(capacity).cast("long").alias("room"))
            rooms, opened, fitting = rooms.union(fresh) if rooms else fresh, opened + new, longest
        share = F.greatest(F.floor(F.col("room") / fitting), F.lit(1))
        gaps = rooms.where(F.col("room") >= shortest).select(
            F.floor(F.col("room") / share).alias("size"), F.lit(None).cast("long").alias("item"), "sequence",
            F.explode(F.sequence(F.lit(1), share.cast("int"))).alias("part"),
        ).drop("part")
        both = gaps.union(waiting.select(F.col("length").alias("size"), "item", F.lit(None).cast("long").alias("sequence")))
        order = [F.desc("size"), F.asc_nulls_first("item"), F.asc("sequence")]
        swept = both.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
            _sweep, "range int, item long, length long, sequence long, place long"
        )
        swept = stored(swept, "swept")
        flows = F.broadcast(_hand_over(swept))
        late = swept.where("item is not null and sequence is null").alias("p").join(
            flows.alias("f"), F.expr("p.range = f.range and p.place between f.first and f.last"), "left"
        ).select("item", "length", "giver", (F.col("place") + F.col("shift")).alias("taken"))
        free = swept.where("item is null").select(F.col("range").alias("giver"), F.col("place").alias("taken"), "sequence")
        late = stored(late.join(free, ["giver", "taken"], "left").select("item", "length", "sequence"), "handed-over")
        fits = swept.where("item is not null and sequence is not null").select("item", "length", "sequence")
        fits = fits.union(late.where("sequence is not null"))
        placed.append(fits)
        used = fits.groupBy("sequence").agg(F.sum("length").alias("used"))
        rooms = stored(rooms.join(used, "sequence", "left").select("sequence", (F.col("room") - F.coalesce("used", F.lit(0))).alias("room")).where("room > 0"), "rooms")
        waiting = late.where("sequence is null").select("item", "length")
    if not placed:
        return items.select("item", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    everything = placed[0]
    for more in placed[1:]:
        everything = everything.union(more)
    order = Window.partitionBy("sequence").orderBy(F.desc("length"), "item").rowsBetween(Window.unboundedPreceding, -1)
    return everything.select("item", F.col("sequence").alias("sequence_id"), F.coalesce(F.sum("length").over(order), F.lit(0)).alias("offset"))


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048, end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize all documents and pack them into as few sequences of ``capacity`` tokens as best fit can.

    Returns the columns of ``token_pieces`` with ``sequence_id`` and ``offset``. With
    ``with_ids``, joining the ``ids`` of a sequence by offset gives its tokens. Repeated rows
    are packed as often as they come; an empty table gives an empty result.
    """
    pieces = token_pieces(docs, tokenizer, id_col, text_col, capacity, end_id, with_ids)
    pieces = stored(pieces.withColumn("item", F.monotonically_increasing_id()), "token-pieces")
    return pieces.join(best_fit(pieces, capacity), "item").drop("item")
