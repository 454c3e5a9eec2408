"""The text operators applied to a folder of tables, each ``(spark, source_dir) -> DataFrame``.

They read ``documents`` (and ``labels`` to learn from) whole and return one compact row
per document or piece. Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.exact_dedup import mark_copies
from orderlake.llm.language import fit_language, predict_language
from orderlake.llm.packing import pack_documents
from orderlake.llm.personal_data import find_personal_data
from orderlake.llm.quality_neighbours import fit_neighbours, score_by_neighbours
from orderlake.llm.quality_rules import fit_quality, judge_quality
from orderlake.llm.repeated_passages import repeated_passages
from orderlake.llm.sentencepiece_tokens import verify_encoding
from orderlake.llm.simhash import near_copies
from orderlake.llm.tables import held_out
from orderlake.sources.tables import read_source

#: Kinds of personal data whose spans are counted and digested one by one.
COUNTED = ("email", "ip", "card", "phone")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are exact copies of which, white space aside, and which one stays."""
    return mark_copies(read_source(spark, source_dir, "documents")).drop("document")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    return pack_documents(read_source(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def near_copy_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = near_copies(read_source(spark, source_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts of the common kinds."""
    found = find_personal_data(read_source(spark, source_dir, "documents"))
    spans = F.col("spans")
    counts = [F.size(_of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in COUNTED]
    base = _of_kinds(spans, *COUNTED)
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))


def removed_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document repeat a passage of an earlier one, and a digest of the rest."""
    found = repeated_passages(read_source(spark, source_dir, "documents"))
    lengths = F.transform("removed", lambda x: (x["end"] - x["start"]).cast("long"))
    removed = F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n)
    return found.select("doc_id", "n_words", removed.alias("n_removed"), "kept_sha256")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts behind the quality rules and whether each document is kept."""
    docs = read_source(spark, source_dir, "documents")
    return judge_quality(docs, fit_quality(docs, read_source(spark, source_dir, "labels"))).drop("document")


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every text, learned from two thirds of the documents."""
    docs = read_source(spark, source_dir, "documents")
    left_out = held_out(F.col("doc_id"), 3, 1)
    found = predict_language(docs, fit_language(docs.where(~left_out)))
    return found.select("doc_id", left_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every text by its labelled neighbours, learned from four fifths of the labels."""
    docs, labels = read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "labels")
    left_out = held_out(F.col("doc_id"), 5, 0)
    model = fit_neighbours(docs, labels.where(~left_out), F.col("quality"))
    scores = score_by_neighbours(docs, model)
    return scores.select("doc_id", left_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def piece_encodings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Length and digest of each document's SentencePiece ids, checked by decoding and by the original library."""
    return verify_encoding(read_source(spark, source_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
