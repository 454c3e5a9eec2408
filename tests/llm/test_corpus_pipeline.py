"""The pipeline from raw documents to sequences to train on, over made-up documents."""

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, words=60):
    return " ".join(rng.choice(["river", "old", "bridge", "slow", "green", "water", "stone", "light"]) + str(rng.randrange(40)) for _ in range(words))


def test_last_stage_gives_training_tokens(spark):
    docs = spark.createDataFrame([(1, "The river runs under old bridges."), (2, "Slowly.")], "doc_id long, text string")
    _, last = corpus_pipeline.STAGES[-1]
    packed = last(spark, docs, "").orderBy("sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    assert {r.doc_id: r.ids for r in packed} == {r.doc_id: [*tokenizer.encode(r.text).ids, 0] for r in docs.collect()}


def test_all_stages_in_a_row(spark, tmp_dir):
    rng = random.Random(13)
    good = {i: prose(rng) for i in range(200)}
    bad = {i: " ".join(w + "###" for w in prose(rng).split()) for i in range(200, 260)}
    long = prose(rng, 4000)
    twice = good[0].replace(" ", "\n")
    # The address is invented.
    near, private = long + " end", prose(rng) + " write to jo.doe@mail.example today"
    extra = {300: twice, 301: long, 302: near, 303: private, 304: None, 305: "", 306: "too short"}
    texts = good | bad | extra
    docs = spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in texts.items()], SCHEMA)
    docs.write.parquet(f"{tmp_dir}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in [*range(0, 200, 2), *range(200, 260, 2)]]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{tmp_dir}/labels.parquet")

    packed = corpus_pipeline.run(spark, tmp_dir).collect()
    kept = good | {301: long, 303: private.replace("jo.doe@mail.example", "[EMAIL]")}
    pieces, sequences, tokenizer = {}, {}, Tokenizer.from_file(TOKENIZER)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        pieces.setdefault(r.doc_id, []).extend(r.ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces == {i: [*tokenizer.encode(t).ids, 0] for i, t in kept.items()}
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048


def test_stages_take_odd_rows_and_empty_tables(spark, tmp_dir):
    odd = spark.createDataFrame([(1, None, None, None, None), (2, "", "x", "y", 0), (2, "", "x", "y", 0), (None, "a", None, None, 1)], SCHEMA)
    spark.createDataFrame([(None, None, None)], "doc_id long, quality long, toxic long").write.parquet(f"{tmp_dir}/labels.parquet")
    for docs in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, tmp_dir)
            assert name == "packing" or out.columns == docs.columns
            assert out.count() <= 4
