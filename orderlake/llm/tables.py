"""Shared helpers: intermediate tables and the plain form of a table of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.workspace import stored as stored

#: The characters that separate words, for Java's and Python's regular expressions.
BLANKS = r"[\x20\x09-\x0D]"


def plain(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_row: bool = False) -> DataFrame:
    """Just ``doc_id`` and ``text`` (null becomes empty), so no other column can clash.

    With ``keep_row`` the whole input row follows as the struct ``document``.
    """
    row = [F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document")] if keep_row else []
    text = F.coalesce(docs[f"`{text_col}`"], F.lit(""))
    return docs.select(docs[f"`{id_col}`"].alias("doc_id"), text.alias("text"), *row)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the held-out part, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def text_blocks(texts: pa.Array, at_once: int, most_bytes: int = 8 << 20) -> Iterator[tuple[int, int]]:
    """Start and length of blocks of at most ``at_once`` values that hold ``most_bytes`` or a single value."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_pylist() if pa.types.is_string(texts.type) else [0] * len(texts)
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and (i - start == at_once or held + size > most_bytes):
            yield start, i - start
            start, held = i, 0
        held += size
    yield start, len(texts) - start


def by_text(score: Callable[[pa.Array], pa.Array], schema: str, at_once: int = 512) -> Callable[[Column], Column]:
    """A column function that applies ``score`` to Arrow blocks of at most ``at_once`` texts or 8 MB.

    Only the text goes to Python; the other columns wait in the JVM.
    """

    def blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([score(texts.slice(*block)) for block in text_blocks(texts, at_once)])

    blocks.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(blocks, f"struct<{schema}>")
