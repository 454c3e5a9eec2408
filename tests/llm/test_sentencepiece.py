"""The rebuilt SentencePiece tokenizer against the original library, over odd made-up texts."""

import os
import random
from array import array

import sentencepiece
from tokenizers import normalizers

from orderlake.llm.sentencepiece_tokens import PieceModel, decode_ids, encode_texts, piece_codec, verify_encoding

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["a", "the ", "  ", "\n", "é", "𝄞", "▁", "<s>", "<unk>", "<0x41>", "\t", " ", "aaaa", "ing", "\x00", "中", " x", "ﬁ", "Å"]


def made_up(count, size=25):
    rng = random.Random(12)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randrange(size))) for _ in range(count)]


def test_ids_and_texts_match_the_original():
    original, codec = sentencepiece.SentencePieceProcessor(model_file=PATH), piece_codec(PATH)
    texts = made_up(3000) + ["", " ", "word " * 20_000]
    ids = codec.encode(texts)
    assert [x.tolist() for x in ids] == original.encode(texts)
    assert codec.decode(ids) == original.decode([x.tolist() for x in ids])


def test_whole_texts_are_compared():
    """A wrong normaliser must show, even where each word alone would be encoded well."""
    texts = made_up(1000)
    _, same, back = piece_codec(PATH).verify(texts)
    assert all(same) and all(back)
    broken = piece_codec.__wrapped__(PATH)
    broken._whole.normalizer = normalizers.Sequence([normalizers.Lowercase(), broken._whole.normalizer])
    _, same, back = broken.verify(["", "a", "bridges over Rivers"])
    assert (same, back) == ([True, True, False], [True, True, False])


def test_only_odd_ids_need_the_library_to_decode():
    codec = piece_codec.__wrapped__(PATH)
    usual = codec.encode(made_up(500))
    # Control pieces, lone bytes and broken characters, made up for this test.
    odd = [array("I", [i, 300, i]) for i in range(300)]
    want = [codec._whole.decode_batch([x.tolist() for x in ids], skip_special_tokens=False) for ids in (usual, odd)]
    assert codec.decode(odd) == want[1]
    codec._whole = None
    assert codec.decode(usual) == want[0]


def test_model_file_is_read_whole():
    original = sentencepiece.SentencePieceProcessor(model_file=PATH)
    with open(PATH, "rb") as file:
        model = PieceModel.read(file.read())
    assert [text for text, _, _ in model.pieces] == [original.id_to_piece(i) for i in range(original.vocab_size())]
    assert [score for _, score, _ in model.pieces] == [original.get_score(i) for i in range(original.vocab_size())]


def test_documents_encode_and_decode(spark):
    rows = list(enumerate(made_up(200))) + [(500, None), (501, "same"), (501, "same")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    back = decode_ids(encode_texts(docs, PATH), PATH).collect()
    assert len(back) == len(rows)
    assert all(r.decoded == (r.document.text or "").replace("▁", " ") for r in back)
    checked = verify_encoding(docs, PATH).collect()
    assert all(r.same_ids and r.round_trip for r in checked)
    assert {r.doc_id: r.n_tokens for r in checked} == {r.doc_id: len(r.ids) for r in back}
    assert verify_encoding(docs.limit(0), PATH).count() == 0
