"""Packing: exact token round trips, gapless sequences and few of them."""

import bisect
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderlake.llm.packing import best_fit, pack_documents
from orderlake.llm.tokens import LETTERS, MARKS, WordEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def sequential_best_fit(lengths, capacity):
    gaps, count = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, length)
        count += at == len(gaps)
        bisect.insort(gaps, (capacity if at == len(gaps) else gaps.pop(at)) - length)
    return count


@pytest.mark.parametrize("low, high, count", [(1, 100, 3000), (20, 45, 900), (70, 70, 200), (1, 1, 500)])
def test_best_fit_fills_sequences(spark, low, high, count):
    rng = random.Random(low)
    lengths = {i: rng.randint(low, high) for i in range(count)}
    placed = best_fit(spark.createDataFrame(list(lengths.items()), "item long, length long"), 100).collect()
    assert sorted(r["item"] for r in placed) == sorted(lengths)
    ends = {}
    for sequence, offset, item in sorted((r.sequence_id, r.offset, r["item"]) for r in placed):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + lengths[item]
    assert max(ends.values()) <= 100
    assert len(ends) <= 1.02 * sequential_best_fit(lengths.values(), 100) + 1


def test_packed_ids_round_trip(spark):
    # Made-up texts, with odd white space, combining marks and a special token's string.
    rng = random.Random(7)
    parts = ["Word's", "don't", "É", "é", "́x", "𝄞", "12,5", " ", " ", "\x1c", "<|endoftext|>", "ΣΑΣ", "\x00", "a" * 300, "!?."]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", "\n", "\t\x0b"]) for _ in range(rng.randrange(60))) for _ in range(300)]
    rows = list(enumerate(texts)) + [(400, None), (401, ""), (402, "long text " * 3000), (403, "same"), (403, "same")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, piece int")
    packed = pack_documents(docs, PATH, capacity=128, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(PATH)
    found = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.length == len(r.ids) <= 128 and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        if r.doc_id != 403:
            assert r.start == len(found.get(r.doc_id, []))
        found.setdefault(r.doc_id, []).extend(r.ids)
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert found[i] == ids * (2 if i == 403 else 1)
    assert pack_documents(docs.limit(0), PATH).count() == 0


def test_words_are_remembered_once_for_all_their_forms():
    encoder, tokenizer = WordEncoder(PATH), Tokenizer.from_file(PATH)
    texts = ["Word word\tWORD, (word) word!", "", " \n", "word! WoRd"]
    texts += [f"{a}b{a} B{a}{mark} {mark}{a}" for a in LETTERS for mark in MARKS]
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(pa.array(texts))]
        assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encoder.clear()
    encoder.encode(pa.array(["Word word\tWORD, word!"]))
    assert sorted(encoder._ids) == ["", "!", ",", "word"]
