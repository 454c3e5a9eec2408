"""SentencePiece encoding and decoding on the tokenizers library.

The model file is a protocol buffer. Its pieces, scores and normaliser settings are read
here and rebuilt as a tokenizer of the tokenizers library, for both unigram and BPE models.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from orderlake.llm.memory import remember
from orderlake.llm.tables import by_text, plain

MARK = "▁"
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
#: Field numbers of the model file.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
MODEL_TYPE, BYTE_FALLBACK = 3, 35
CHARSMAP, DUMMY_PREFIX, REMOVE_EXTRA_BLANKS, ESCAPE_BLANKS = 2, 3, 4, 5
#: Piece types and model types.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(kind) or varint()
        yield key >> 3, data[at : at + size]
        at += size


@dataclass
class PieceModel:
    """What a model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    remove_extra_blanks: bool = True

    @classmethod
    def read(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(data):
            if number == PIECES:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0]
                model.pieces.append((piece.get(PIECE_TEXT, b"").decode(), score, piece.get(PIECE_TYPE, NORMAL)))
            elif number == TRAINER:
                trainer = dict(_fields(value))
                model.kind = trainer.get(MODEL_TYPE, UNIGRAM)
                model.byte_fallback = bool(trainer.get(BYTE_FALLBACK, 0))
            elif number == NORMALIZER:
                rules = dict(_fields(value))
                if not rules.get(ESCAPE_BLANKS, 1):
                    raise ValueError("models that keep blanks as they are have no word mark and are not supported")
                model.charsmap = rules.get(CHARSMAP, b"")
                model.dummy_prefix = bool(rules.get(DUMMY_PREFIX, 1))
                model.remove_extra_blanks = bool(rules.get(REMOVE_EXTRA_BLANKS, 1))
        return model

    def merges(self) -> list[tuple[str, str]]:
        """Every pair of pieces that forms a piece, best score first."""
        usable = {text: score for text, score, kind in self.pieces if kind in (NORMAL, USER_DEFINED)}
        pairs = [(-score, len(text[:i]), text[:i], text[i:]) for text, score in usable.items() for i in range(1, len(text))
                 if text[:i] in usable and text[i:] in usable]
        return [(left, right) for _, _, left, right in sorted(pairs)]

    def piece_bytes(self) -> dict[int, bytes]:
        """The UTF-8 bytes that each normal or byte piece stands for, by id."""
        pieces = [(i, text, kind) for i, (text, _, kind) in enumerate(self.pieces)]
        normal = {i: text.replace(MARK, " ").encode() for i, text, kind in pieces if kind == NORMAL}
        return normal | {i: bytes([int(text[3:-1], 16)]) for i, text, kind in pieces if kind == BYTE}

    def marks_start_words(self) -> bool:
        """Whether no piece has a word mark after another character, so that words are independent."""
        return not any(MARK in text.lstrip(MARK) for text, _, kind in self.pieces if kind in (NORMAL, USER_DEFINED))

    def tokenizer(self) -> Tokenizer:
        texts = [text for text, _, _ in self.pieces]
        unknown = next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)
        if self.kind == BPE:
            vocabulary = {text: i for i, text in enumerate(texts)}
            model = models.BPE(vocabulary, self.merges(), unk_token=texts[unknown], fuse_unk=True, byte_fallback=self.byte_fallback)
        elif self.kind == UNIGRAM:
            model = models.Unigram([(text, score) for text, score, _ in self.pieces], unknown, self.byte_fallback)
        else:
            raise ValueError(f"model type {self.kind} is neither unigram nor BPE")
        built = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.remove_extra_blanks:
            steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(MARK)] if self.dummy_prefix else []
        built.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
        if self.marks_start_words():
            built.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}*[^{MARK}]+|{MARK}+"), "isolated")
        own = [AddedToken(text, normalized=True) for text, _, kind in self.pieces if kind == USER_DEFINED]
        if own:
            built.add_tokens(own)
        prefix = [decoders.Strip(" ", 1, 0)] if self.dummy_prefix else []
        built.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *prefix])
        return built


class PieceCodec:
    """Encodes and decodes with a rebuilt model, and checks it against the original library.

    Where pieces can't span words, the ids of recent words are remembered. Texts are decoded by joining
    the bytes of their pieces; the tokenizers library decodes those with unusual pieces or broken characters.
    """

    def __init__(self, path: str, remembered: int = 700_000):
        with open(path, "rb") as file:
            model = PieceModel.read(file.read())
        self._whole, self._words = model.tokenizer(), None
        self._original = SentencePieceProcessor(model_file=path)
        self._ids: dict[str, bytes] = {}
        self._remembered = remembered
        self._bytes, self._prefix = model.piece_bytes(), " " * model.dummy_prefix
        if model.marks_start_words() and not any(kind == USER_DEFINED for _, _, kind in model.pieces):
            # Words arrive normalised and split, so the bare model is enough.
            self._words = Tokenizer(self._whole.model)

    def clear(self) -> None:
        """Forget all words."""
        self._ids = {}

    def encode(self, texts: list[str]) -> list[array]:
        """The ids of each text as an array of unsigned 32-bit numbers."""
        # Spark's tasks fill the cores already; threads within a task would only cost time.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if not self._words:
            return [array("I", found.ids) for found in self._whole.encode_batch_fast(texts, add_special_tokens=False)]
        remember(self)
        if len(self._ids) > self._remembered:
            self.clear()
        split = [WORDS.findall(self._whole.normalizer.normalize_str(text)) for text in texts]
        new = [word for word in set().union(*split) if word not in self._ids]
        found = self._words.encode_batch_fast(new, add_special_tokens=False)
        self._ids.update((word, array("I", x.ids).tobytes()) for word, x in zip(new, found))
        return [array("I", b"".join(map(self._ids.__getitem__, words))) for words in split]

    def decode(self, ids: list[array]) -> list[str]:
        return [self._decoded(x) for x in ids]

    def _decoded(self, ids: array) -> str:
        try:
            return b"".join(map(self._bytes.__getitem__, ids)).decode().removeprefix(self._prefix)
        except (KeyError, UnicodeDecodeError):
            return self._whole.decode(ids.tolist(), skip_special_tokens=False)

    def verify(self, texts: list[str]) -> tuple[list[array], list[bool], list[bool]]:
        """Ids, whether the original library gives the same for the whole text, and whether decoding gives it back."""
        ids = self.encode(texts)
        same = [a.tolist() == b for a, b in zip(ids, self._original.encode(texts, num_threads=1))]
        return ids, same, [a.replace(MARK, " ") == b for a, b in zip(texts, self.decode(ids))]


@lru_cache(maxsize=2)
def piece_codec(path: str) -> PieceCodec:
    """The codec of a model file, kept for all tasks of a Python worker."""
    return PieceCodec(path)


def encode_texts(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every text, as ``doc_id``, ``ids`` and the input row as ``document``.

    ``model`` is the path of a SentencePiece model on every machine. A null text counts as
    empty and has no ids.
    """

    def encoded(texts: pa.Array) -> pa.Array:
        ids = [pa.array(x, pa.int32()) for x in piece_codec(model).encode(texts.to_pylist())]
        return pa.StructArray.from_arrays([pa.array(ids, pa.list_(pa.int32()))], ["ids"])

    rows = plain(docs, id_col, text_col, keep_row=True)
    return rows.withColumn("found", by_text(encoded, "ids array<int>")("text")).select("doc_id", "found.ids", "document")


def decode_ids(rows: DataFrame, model: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``rows`` with the text of their token ids in ``text_col``; null ids give an empty text."""

    def decoded(ids: pa.Array) -> pa.Array:
        texts = piece_codec(model).decode([array("I", x or []) for x in ids.to_pylist()])
        return pa.StructArray.from_arrays([pa.array(texts, pa.string())], ["text"])

    return rows.withColumn(text_col, by_text(decoded, "text string")(ids_col)["text"])


def verify_encoding(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode, decode and compare every text with the original library, without keeping the ids.

    Returns ``doc_id``, ``n_tokens``, ``ids_crc32`` (of little-endian unsigned 32-bit ids), ``same_ids``
    (the original library gives the same) and ``round_trip`` (decoding gives the text
    back; the word mark itself can't be told from a blank). Repeated rows come out as often as
    they come in, and an empty table gives an empty result.
    """

    def verified(texts: pa.Array) -> pa.Array:
        ids, same, back = piece_codec(model).verify(texts.to_pylist())
        columns = [[len(x) for x in ids], [zlib.crc32(x.tobytes()) for x in ids], same, back]
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["n_tokens", "ids_crc32", "same_ids", "round_trip"])

    schema = "n_tokens long, ids_crc32 long, same_ids boolean, round_trip boolean"
    rows = plain(docs, id_col, text_col)
    return rows.withColumn("found", by_text(verified, schema, at_once=256)("text")).select("doc_id", "found.*")
