"""From raw documents to packed training sequences, in five stages.

Every stage is stored before the next one reads it, so a lost executor or a failed stage
costs only that stage. ``run(spark, source_dir)`` applies them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.llm.exact_dedup import drop_copies
from orderlake.llm.packing import pack_documents
from orderlake.llm.personal_data import mask_personal_data
from orderlake.llm.quality_rules import fit_quality, judge_quality
from orderlake.llm.queries import tokenizer_file
from orderlake.llm.simhash import drop_near_copies
from orderlake.llm.tables import stored
from orderlake.sources.tables import read_source


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, learned from the labels beside them."""
    model = fit_quality(docs, read_source(spark, source_dir, "labels"))
    return judge_quality(docs, model).where("kept").select("document.*")


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs, shingle=4, distance=4)


def hide_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize the documents and place their token ids in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", keep_distinct_texts),
    ("near dedup", keep_one_of_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the packed pieces with their token ids.

    The ``ids`` of a sequence, joined by offset, are its tokens. The result is stored only until the
    application ends, so write it where it is to stay.
    """
    docs = read_source(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
