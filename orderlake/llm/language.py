"""Language identification with a byte convolutional network.

Filters of several widths slide over the bytes of fixed-length windows; the maximum of
each filter over a window feeds a softmax over the languages. The network is trained in
numpy on a bounded sample of labelled texts. A text's language is the one with the highest
mean probability over all of its windows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.tables import by_text, plain

WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
WINDOW = 256
UNKNOWN = "und"


def windows(text: str, length: int = WINDOW) -> np.ndarray:
    """The bytes of a text in rows of ``length``; blanks fill up the last row."""
    data = text.encode()
    data += b" " * (-len(data) % length or (length if not data else 0))
    return np.frombuffer(data, np.uint8).reshape(-1, length)


@dataclass
class LanguageModel:
    """Byte embedding, one filter bank for each width, and the output layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    shift: np.ndarray

    @classmethod
    def start(cls, languages: list[str], seed: int = 0) -> LanguageModel:
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        total = FILTERS * len(WIDTHS)
        return cls(
            languages, normal(256, EMBEDDING), [normal(w, EMBEDDING, FILTERS) for w in WIDTHS],
            np.zeros(total, np.float32), normal(total, len(languages)), np.zeros(len(languages), np.float32),
        )

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        raw = np.maximum(pooled + self.bias, 0) @ self.output + self.shift
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """What two neighbouring bytes add to every filter, as its first and as its second two.

        A filter is linear before the maximum, so these two tables replace its products.
        """
        tables = np.zeros((4, 256, FILTERS * len(WIDTHS)), np.float32)
        for k, bank in enumerate(self.filters):
            for at, weights in enumerate(bank):
                tables[at, :, k * FILTERS : (k + 1) * FILTERS] = self.embedding @ weights
        join = lambda a, b: (a[:, None] + b[None]).reshape(65536, -1)
        return join(tables[0], tables[1]), join(tables[2], tables[3])


def pool(rows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The maximum of every filter over each window (all places where the widest filter fits)."""
    both = rows[:, :-1].astype(np.int32) << 8 | rows[:, 1:]
    found = np.take(tables[0], both[:, :-2], axis=0)
    found += np.take(tables[1], both[:, 2:], axis=0)
    return found.max(axis=1)


def train(rows: np.ndarray, wanted: np.ndarray, languages: list[str], epochs: int = 6, batch: int = 64) -> LanguageModel:
    """Fit the network to windows and the number of their language, with Adam."""
    model = LanguageModel.start(languages)
    if not len(rows):
        return model
    weights = [model.embedding, *model.filters, model.bias, model.output, model.shift]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    rng, step = np.random.default_rng(1), 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // batch)):
            x, y = rows[part], wanted[part]
            coded, pooled, places = model.embedding[x], [], []
            spots = x.shape[1] - max(WIDTHS) + 1
            for width, bank in zip(WIDTHS, model.filters):
                values = sum(coded[:, i : i + spots] @ bank[i] for i in range(width))
                places.append(values.argmax(axis=1))
                pooled.append(values.max(axis=1))
            joined = np.concatenate(pooled, axis=1)
            hidden = np.maximum(joined + model.bias, 0)
            error = model.probabilities(joined)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ model.output.T) * (hidden > 0)
            slopes = [np.zeros_like(w) for w in weights]
            slopes[-3], slopes[-2], slopes[-1] = back.sum(axis=0), hidden.T @ error, error.sum(axis=0)
            for k, (width, bank, place) in enumerate(zip(WIDTHS, model.filters, places)):
                part_back = back[:, k * FILTERS : (k + 1) * FILTERS]
                for i in range(width):
                    at = x[np.arange(len(y))[:, None], place + i]
                    slopes[1 + k][i] = np.einsum("nfe,nf->ef", model.embedding[at], part_back)
                    np.add.at(slopes[0], at, part_back[:, :, None] * bank[i].T[None])
            step += 1
            for w, slope, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope**2 - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def _shared_sample(ids: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` of ``doc_id`` and ``lang``, as evenly from all languages as their numbers allow.

    A first choice within 64 lots of each language keeps a large language from meeting in one task.
    """
    hashed = ids.withColumn("hash", F.xxhash64("doc_id")).withColumn("lot", F.pmod("hash", F.lit(64)))
    in_lot = F.row_number().over(Window.partitionBy("lang", "lot").orderBy("hash", "doc_id"))
    few = hashed.withColumn("place", in_lot).where(F.col("place") <= rows // 32 + 8)
    in_language = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "doc_id"))
    return few.withColumn("place", in_language).orderBy("place", "hash", "doc_id", "lang").limit(rows).select("doc_id", "lang")


def fit_language(
    docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 3000, sample_windows: int = 4
) -> LanguageModel:
    """Train on at most ``sample_rows`` texts with a known language, chosen by a hash of their id.

    The languages share the sample evenly, so a rare one is learned too; what one can't fill goes to
    the others. ``sample_windows`` bounds the windows of each text that are learned from; they are spread
    over the whole text. Texts without a letter or a language are left out. Without any text the model knows no language.
    """
    known = docs.where(docs[f"`{lang_col}`"].isNotNull() & docs[f"`{text_col}`"].rlike(r"\p{L}"))
    lang = F.col(f"`{lang_col}`").cast("string").alias("lang")
    chosen = _shared_sample(known.select(F.col(f"`{id_col}`").alias("doc_id"), lang), sample_rows)

    def cut(batches):
        for batch in batches:
            parts = []
            for text in batch["text"]:
                rows = windows(text.as_py())
                parts.append(rows[np.unique(np.linspace(0, len(rows) - 1, sample_windows).astype(int))].tobytes())
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(parts, pa.binary())], ["lang", "bytes"])

    texts = plain(known, id_col, text_col).join(F.broadcast(chosen), "doc_id").select("lang", "text")
    sample = sorted(texts.mapInArrow(cut, "lang string, bytes binary").toArrow().to_pylist(), key=lambda r: (r["lang"], r["bytes"]))
    languages = sorted({r["lang"] for r in sample})
    blocks = [np.frombuffer(r["bytes"], np.uint8).reshape(-1, WINDOW) for r in sample]
    rows = np.concatenate([np.empty((0, WINDOW), np.uint8), *blocks])
    wanted = np.repeat([languages.index(r["lang"]) for r in sample], [len(b) for b in blocks]).astype(int)
    return train(rows, wanted, languages)


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (mean probability) and the input row as ``document``.

    Every window of the whole text counts alike. A null text and one without
    a letter get ``und`` and score 0, as do all texts when the model knows no language.
    Repeated rows are judged alike, and an empty table gives an empty result.
    """
    tables = []

    def predicted(texts: pa.Array) -> pa.Array:
        if not tables:
            tables.extend(model.pairs())
        names, scores = [], []
        for text in texts.to_pylist():
            if not model.languages or not any(map(str.isalpha, text)):
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            rows, total = windows(text), np.zeros(len(model.languages))
            for at in range(0, len(rows), 64):
                total += model.probabilities(pool(rows[at : at + 64], tables)).sum(axis=0, dtype=np.float64)
            names.append(model.languages[int(total.argmax())])
            scores.append(min(1.0, float(total.max() / len(rows))))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    rows = plain(docs, id_col, text_col, keep_row=True)
    return rows.withColumn("found", by_text(predicted, "lang_pred string, score double")("text")).select("doc_id", "found.*", "document")
