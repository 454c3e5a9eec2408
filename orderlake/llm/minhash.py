"""Document fingerprints by one-permutation MinHash, with built-in functions only.

Every shingle of a text is hashed once. The hash's top bits choose a bin, and each bin
keeps its smallest hash. Two texts agree in a bin with a probability equal to the Jaccard
likeness of their shingles. A short text leaves bins empty; each of these borrows the value
of another bin, tried in a fixed random order of its own (optimal densification). Only
the low-order bits of every bin are stored, packed six to a character of base64, and the chance
agreement that this causes is taken out of the estimate.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bins of a fingerprint; the top eight bits of a hash choose one.
BINS = 256
#: Stored bits of each bin: one base64 character.
BITS = 6
_BASE64 = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
_WHITE = " \t\n\x0b\x0c\r"
#: The largest hash of every bin; it stands for an empty one.
_LAST = [(top << 56) | (1 << 56) - 1 for top in range(-BINS // 2, BINS // 2)]


def _bin(value: Column) -> Column:
    return F.shiftright(value, 56)


def _shingle_hashes(words: Column, size: int) -> Column:
    """Hash of every run of ``size`` word hashes; of all of them if there are fewer."""
    firsts = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(1)))
    return F.transform(firsts, lambda first, i: F.xxhash64(first, *[F.get(words, i + k) for k in range(1, size)]))


def _filled(codes: Column) -> Column:
    """Let every empty bin (-1) take the value of the first filled one in its own order of attempts.

    Round r copies from bin h(r), which may itself have borrowed before, so the attempts
    double with every round. Eight random rounds are followed by eight that reach every bin.
    """

    def attempt(state: Column, r: Column) -> Column:
        def donor(i: Column) -> Column:
            sweep = i + F.pmod(F.lit(BINS) / F.pow(F.lit(2.0), r - 8), F.lit(BINS)).cast("int")
            return F.when(r <= 8, F.xxhash64(i, r)).otherwise(sweep.cast("long")).bitwiseAND(F.lit(BINS - 1).cast("long")).cast("int")

        borrowed = F.transform(state, lambda v, i: F.when(v >= 0, v).otherwise(F.get(state, donor(i))))
        return F.when(F.array_contains(state, -1), borrowed).otherwise(state)

    return F.aggregate(F.sequence(F.lit(1), F.lit(16)), codes, attempt)


def add_fingerprints(df: DataFrame, texts: Mapping[str, str], shingle: int = 5) -> DataFrame:
    """Append a fingerprint column for each text column, given as ``{new column: text column}``.

    Shingles are runs of ``shingle`` words as written; a shorter text is one shingle. Equal texts have
    equal fingerprints. A null text counts as empty, and all texts without words share one
    fingerprint. The string has 256 characters, one for each bin.
    """
    names = [(new, f"__{i}_{new}") for i, new in enumerate(texts)]
    kept = [df[f"`{c}`"] for c in df.columns]

    def step(rows: DataFrame, make) -> DataFrame:
        return rows.withColumns({work: make(F.col(f"`{work}`")) for _, work in names})

    rows = df.select(*kept, *[F.coalesce(df[f"`{texts[new]}`"], F.lit("")).alias(work) for new, work in names])
    rows = step(rows, lambda text: F.split(F.btrim(text, F.lit(_WHITE)), f"[{_WHITE}]+"))
    rows = step(rows, lambda words: F.transform(words, lambda w: F.xxhash64(w)))
    rows = step(rows, lambda words: F.sort_array(F.concat(_shingle_hashes(words, shingle), F.lit(_LAST))))
    rows = step(rows, lambda h: F.filter(h, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(h, i - 1)))))
    low = F.lit((1 << BITS) - 1).cast("long")
    empty = F.lit((1 << 56) - 1)
    rows = step(
        rows,
        lambda mins: F.transform(
            mins, lambda x: F.when(x.bitwiseAND(empty) == empty, -1).otherwise(x.bitwiseAND(low).cast("int"))
        ),
    )
    rows = step(rows, _filled)
    rows = step(rows, lambda codes: F.array_join(F.transform(codes, lambda c: F.substring(F.lit(_BASE64), c + 1, F.lit(1))), ""))
    return rows.withColumnsRenamed({work: new for new, work in names})


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two fingerprinted texts, from 0 to 1."""
    same = F.zip_with(F.split(a, "", BINS), F.split(b, "", BINS), lambda x, y: (x == y).cast("int"))
    share = F.aggregate(same, F.lit(0), lambda n, x: n + x) / BINS
    chance = 0.5**BITS
    return F.greatest((share - chance) / (1 - chance), F.lit(0.0))
