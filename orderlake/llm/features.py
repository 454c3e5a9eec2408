"""Hashed word and character n-gram features, and the bounded sample that classifiers learn from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.hashing import word_hashes
from orderlake.llm.tables import plain

#: Buckets for words, and as many again for runs of three bytes and for pairs of words.
BUCKETS = 2048


def hashed_features(text: str, pairs: bool = False) -> np.ndarray:
    """Square roots of the shares of hashed words and byte trigrams, so length has no weight.

    With ``pairs``, runs of two words follow in buckets of their own, so the order of words counts too.

    A word that repeats the one before it counts in the first bucket, as a repetition and not as
    that word, so that what is learned from some stuttering texts holds for others.
    """
    data = text.encode()
    codes = np.frombuffer(data, np.uint8).astype(np.uint32)
    grams = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    grams = (grams * np.uint32(2654435761)) >> np.uint32(21)
    hashes = word_hashes(data.split())
    words = hashes & np.uint64(BUCKETS - 1)
    words[1:][hashes[1:] == hashes[:-1]] = 0
    kinds = [words, grams]
    if pairs:
        both = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) * np.uint64(0xBF58476D1CE4E5B9)
        kinds.append(both >> np.uint64(53))
    counts = [np.bincount(x.astype(np.int64), minlength=BUCKETS) / max(1, len(x)) for x in kinds]
    return np.sqrt(np.concatenate(counts)).astype(np.float32)


def feature_matrix(texts: pa.Array, pairs: bool = False) -> np.ndarray:
    return np.array([hashed_features(t.as_py(), pairs) for t in texts], np.float32).reshape(-1, (2 + pairs) * BUCKETS)


def learning_sample(
    docs: DataFrame, labels: DataFrame, label: Column, rows: int, id_col: str = "doc_id", text_col: str = "text", pairs: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 labels of at most ``rows`` labelled documents, chosen by a hash of their id.

    The bound keeps what the Spark driver receives small (8 KB a row, 12 KB with ``pairs``). Null labels and ids are left out.
    """
    known = labels.select(F.col("doc_id"), label.cast("int").alias("label")).where("label is not null and doc_id is not null")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)

    def featured(batches):
        for batch in batches:
            vectors = [hashed_features(t.as_py(), pairs).astype(np.float16).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array(vectors, pa.binary())], ["label", "vector"])

    found = plain(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id").select("label", "text")
    sample = found.mapInArrow(featured, "label int, vector binary").toArrow()
    order = sample.select(["vector"]).append_column("place", pa.array(range(len(sample)), pa.int64())).sort_by("vector")["place"].to_numpy()
    features = np.empty((len(order), (2 + pairs) * BUCKETS), np.float32)
    for row, at in zip(features, order):
        row[:] = np.frombuffer(sample["vector"][int(at)].as_buffer(), np.float16)
    return features, sample["label"].to_numpy()[order].astype(np.float32)
