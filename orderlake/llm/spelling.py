"""Spelling variants: rare words that are one slip away from a much more common one.

PartEnum signatures find the candidates. A word's letters, each numbered by its occurrence, are
a set; one slip changes at most two members of it. The possible members are dealt into parts, and
a signature covers all parts but two. Two words within one slip therefore agree in some
signature. They also agree in their first or last letters, which joins the signature as
a key, so words made of the same letters don't crowd together.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import plain, stored

#: Letters of the Latin script up to U+00FF; the two signs among them are taken for letters.
LETTERS = r"[A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters, with only A to Z lower-cased; none for a null text."""
    runs = plain(docs, id_col, text_col).select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("word"))
    ascii_only = F.octet_length("word") == F.char_length("word")
    return runs.select("doc_id", F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", _UPPER, _LOWER)).alias("word"))


def _signatures(word: Column, ends: int, parts: int) -> Column:
    """Keys of which two words within one slip share at least one."""

    def members(letters: Column) -> Column:
        return F.transform(letters, lambda c, i: F.xxhash64(c, (i - F.array_position(letters, c)).cast("int")))

    def digest(found: Column, part: int) -> Column:
        mine = F.filter(found, lambda h: F.pmod(h, F.lit(parts)) == part)
        return F.aggregate(mine, F.lit(0).cast("long"), lambda total, h: total.bitwiseXOR(h))

    def keys(digests: Column) -> Column:
        rests = [F.xxhash64(F.lit(str(left)), *[digests[p] for p in range(parts) if p not in left]) for left in combinations(range(parts), 2)]
        halves = F.array(F.concat(F.left(word, F.lit(ends)), F.lit("-")), F.concat(F.lit("-"), F.right(word, F.lit(ends))))
        return F.flatten(F.transform(F.array(*rests), lambda rest: F.transform(halves, lambda half: F.xxhash64(rest, half))))

    def bound(value: Column, make) -> Column:
        return F.transform(F.array(value), make)[0]

    letters = F.array_sort(F.split(word, "", F.char_length(word)))
    return bound(letters, lambda a: bound(members(a), lambda m: bound(F.array(*[digest(m, p) for p in range(parts)]), keys)))


def near_words(words: DataFrame, shortest: int, parts: int = 5) -> DataFrame:
    """Pairs ``word``, ``near`` of the distinct ``word`` values that differ by one inserted, deleted or replaced character.

    Each pair comes in both orders. No word may have fewer than ``shortest`` characters.
    """
    keyed = words.select("word", F.explode(_signatures(F.col("word"), shortest // 2, parts)).alias("key"))
    other = keyed.withColumnRenamed("word", "near")
    # Spark judges the keys by the small table of words and would send them all through the driver.
    pairs = keyed.join(other.hint("merge"), "key").where("word < near").where(F.levenshtein("word", "near", 1) == 1)
    pairs = stored(pairs.select("word", "near").distinct(), "near-words")
    return pairs.union(pairs.select("near", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word of the chain of forms from each ``word`` that has one, in steps that double."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        roots = stored(moved, "word-roots")


def spelling_variants(
    occurrences: DataFrame, word_col: str = "word", shortest: int = 6, least: int = 5, ratio: int = 5
) -> DataFrame:
    """Group the words of a corpus under their usual spelling.

    ``occurrences`` has one row for each word in the corpus. Words of at least ``shortest`` characters
    (two or more) that occur ``least`` times are compared; null words are left out. A word's ``form`` is the most
    frequent word one slip away (ties: the first in code-point order), if that occurs at least
    ``ratio`` (two or more) times as often, else null. Returns ``word``, ``form``, ``root`` (the end of the chain of
    forms, or the word itself), ``n``, ``n_near`` (words one slip away) and ``form_n``. An
    empty table gives an empty result.
    """
    found = occurrences.select(occurrences[f"`{word_col}`"].alias("word")).where(F.char_length("word") >= shortest)
    counts = stored(found.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least), "word-counts")
    near = near_words(counts, shortest).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rarity")).alias("near_n"))
    usual = F.col("near_n") >= ratio * F.col("n")
    forms = counts.join(best, "word", "left").select(
        "word",
        F.when(usual, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n"),
    )
    forms = stored(forms, "word-forms")
    return forms.join(_roots(forms.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
