"""Token ids of whole texts, with the ids of each word remembered."""

from __future__ import annotations

import re
import string
from array import array
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from orderlake.llm.memory import remember

#: Marks that may follow a word.
MARKS = string.punctuation
#: Up to U+00FF no letter combines with another or changes its case by its place.
LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
ONLY_LETTERS = re.compile(f"[{LETTERS}]+").fullmatch
#: What stands between joined ids.
NOTHING = pa.scalar(b"", pa.large_binary())


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, word by word.

    Such a tokenizer never joins characters across white space, so a text's ids are those
    of its words in turn. Words recur, which saves most of the work. Where the tokenizer also
    ignores case and splits marks from letters, a word of Latin letters has the same ids in
    any case and with any marks after it, so it is encoded once for all of them.
    """

    def __init__(self, path: str, remembered: int = 500_000):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._spelling = {ord(letter): spell(letter)[0][0] for letter in LETTERS}
        self._ids: dict[str, bytes] = {}
        self._remembered = remembered
        self._splits = all(
            self._whole("Éb" + end) == self._letters("éb") + self._whole(end) for end in [*MARKS, MARKS]
        )

    def _whole(self, word: str) -> bytes:
        """The ids of any word."""
        return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _letters(self, word: str) -> bytes:
        """The ids of a lower-case word of ``LETTERS``, which needs no splitting: the model takes it as it is."""
        spelled = word if word.isascii() else word.translate(self._spelling)
        return array("I", [token.id for token in self._model.tokenize(spelled)]).tobytes()

    def _recalled(self, words: pa.Array) -> pa.Array:
        """The ids of each word; new words are encoded and remembered."""
        coded, known = words.dictionary_encode(), self._ids
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        new = [word for word in distinct if word not in known]
        # All new words are encoded in one go, which keeps the model's tables in the processor's cache.
        ids = [self._letters(word) if self._splits and ONLY_LETTERS(word) else self._whole(word) for word in new]
        known.update(zip(new, ids))
        return pa.array(map(known.__getitem__, distinct), pa.large_binary()).take(coded.indices)

    def _encoded(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words. Letters in lower case and the marks after them are looked up apart."""
        if not self._splits:
            return self._recalled(words)
        stems = pc.ascii_rtrim(words, characters=MARKS)
        simple = pc.match_substring_regex(stems, f"^[{LETTERS}]+$")
        stems = pc.if_else(simple, pc.utf8_lower(stems), words)
        ends = pc.if_else(simple, pc.utf8_ltrim(words, characters=LETTERS), "")
        return pc.binary_join_element_wise(self._recalled(stems), self._recalled(ends), NOTHING)

    def clear(self) -> None:
        """Forget all words."""
        self._ids = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        remember(self)
        if len(self._ids) > self._remembered:
            self.clear()
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids = self._encoded(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), NOTHING).to_pylist()


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a file, kept for all tasks of a Python worker."""
    return WordEncoder(path)
