"""Removing passages that repeat across documents.

Every run of ``window`` consecutive words is hashed (Rabin-Karp) and counted in
Spark; a word goes if a run that covers it also starts in a document with a smaller
id. Adjacent runs merge into maximal intervals.

Most runs occur once, so a cheap test without losses comes before the count: equal
runs have equal smallest half-length hashes (anchors), of which a document has few.
Only runs whose anchor occurs in two documents are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.hashing import covered, sliding_min, window_hashes, word_hashes
from orderlake.llm.tables import plain, stored

KEY = ["doc_id", "text_key"]
INTERVALS = "array<struct<start:int,end:int>>"


def _anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` words the smallest hash among its half-length runs."""
    half = (window + 1) // 2
    return sliding_min(window_hashes(hashes, half), window - half + 1)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _profiles(rows: DataFrame, window: int) -> DataFrame:
    """Per document: number of words, digest of its words and its distinct anchors."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, anchors = [], [], []
            for text in batch["text"]:
                words = text.as_py().encode().split()
                counts.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                found = np.unique(_anchors(word_hashes(words), window)) if len(words) >= window else np.empty(0, np.uint64)
                anchors.append(found.view(np.int64))
            ends = np.cumsum([0, *map(len, anchors)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *anchors])))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(counts, pa.int64()), pa.array(digests, pa.string()), lists],
                [*KEY, "n_words", "digest", "anchors"],
            )

    kinds = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(profile, f"doc_id {kinds}, text_key long, n_words long, digest string, anchors array<long>")


def _suspect_runs(rows: DataFrame, watch: DataFrame, window: int) -> DataFrame:
    """The runs of each document whose anchor is in its ``anchors``: anchor, run hash and first word."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                hashes = word_hashes(batch["text"][i].as_py().encode().split())
                anchors = _anchors(hashes, window)
                shared = batch["anchors"][i].values.to_numpy().view(np.uint64)
                starts = np.flatnonzero(np.isin(anchors, shared))
                same = [pa.repeat(batch[c][i], len(starts)) for c in KEY]
                found = [_signed(anchors[starts]), _signed(window_hashes(hashes, window)[starts]), pa.array(starts.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*same, *found], [*KEY, "anchor", "run", "start"])

    kinds = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(watch, KEY).select(*KEY, "text", "anchors").mapInArrow(
        runs, f"doc_id {kinds}, text_key long, anchor long, run long, start int"
    )


def _cut(rows: DataFrame, repeats: DataFrame, window: int) -> DataFrame:
    """Merge the repeated runs of each document and take their words out."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests = [], []
            for i in range(batch.num_rows):
                words = np.array(batch["text"][i].as_py().encode().split(), object)
                gone = covered(np.unique(batch["starts"][i].values.to_numpy()), window, len(words))
                edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
                removed.append([{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)])
                digests.append(hashlib.sha256(b" ".join(words[~gone])).hexdigest())
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in KEY), pa.array(removed, kind), pa.array(digests, pa.string())], [*KEY, "removed", "kept_sha256"]
            )

    kinds = rows.schema["doc_id"].dataType.simpleString()
    return rows.join(repeats, KEY).select(*KEY, "text", "starts").mapInArrow(
        cut, f"doc_id {kinds}, text_key long, removed {INTERVALS}, kept_sha256 string"
    ).dropDuplicates(KEY)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50) -> DataFrame:
    """Find the words of each document that repeat a passage of a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``removed`` (intervals of word
    positions, end exclusive, in order) and ``kept_sha256``, the digest of the remaining
    words joined by one space. All runs are judged on the input.

    A null text has no words. Rows that share an id never remove each other's words. A row
    without an id keeps all its words and takes none. An empty table gives an empty result.
    """
    rows = plain(docs, id_col, text_col).withColumn("text_key", F.xxhash64("text"))
    profiles = stored(_profiles(rows, window), "word-profiles")

    # A document with the same words as an earlier one goes as a whole and needs no count.
    whole = profiles.where(F.col("n_words") >= window)
    originals = stored(whole.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "distinct-word-sequences")
    judged = profiles.join(originals, "digest", "left").withColumn("copy", F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False)))

    anchors = judged.where("doc_id = first_id").select(*KEY, F.explode("anchors").alias("anchor"))
    spread = [F.min("doc_id").alias("first"), F.max("doc_id").alias("last")]
    shared = stored(anchors.groupBy("anchor").agg(*spread).where("first < last").select("anchor"), "shared-anchors")
    watch = stored(anchors.join(shared, "anchor").groupBy(*KEY).agg(F.collect_set("anchor").alias("anchors")), "watched-documents")

    runs = _suspect_runs(rows, watch, window)
    repeated = stored(runs.groupBy("anchor", "run").agg(*spread).where("first < last").drop("last"), "repeated-runs")
    repeats = runs.join(repeated, ["anchor", "run"]).where("first < doc_id").groupBy(*KEY).agg(F.collect_list("start").alias("starts"))
    cut = _cut(rows, repeats, window)

    everything = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").cast("int").alias("end"))).cast(INTERVALS)
    nothing = F.array().cast(INTERVALS)
    return judged.join(cut, KEY, "left").select(
        "doc_id", "n_words",
        F.when(F.col("copy"), everything).otherwise(F.coalesce("removed", nothing)).alias("removed"),
        F.when(F.col("copy"), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
    )
