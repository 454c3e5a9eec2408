"""Quality counts against brute force, and the learned verdict on held-out made-up texts."""

import random
import re
from collections import Counter

from orderlake.llm.quality_rules import fit_quality, judge_quality, text_counts

WORD = r"[^\x20\x09-\x0D]+"


def brute_counts(text):
    words = re.findall(WORD, text)
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {k for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for k in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_match_brute_force():
    rng = random.Random(8)
    for size in range(200):
        text = "".join(rng.choice(["a", "b", "é#", "𝄞|", " x\n", "\n", "\r\n", "\t", "a b c d e f g h "]) for _ in range(size))
        assert text_counts(text) == brute_counts(text)


def made_up(rng, good):
    words = [rng.choice(["the", "river", "runs", "under", "old", "bridges", "slowly"]) + rng.choice(["", "s", "ed"]) for _ in range(60)]
    return " ".join(words) if good else " ".join(w + rng.choice(["###", "$$$"]) for w in words)


def test_word_order_alone_can_decide(spark):
    """Both kinds have the same words; only the bad ones say them in reverse."""
    rng = random.Random(19)
    phrases = [[f"{a}{n}" for a in ("first", "then", "last")] for n in ("oak", "elm", "ash", "fir")]
    rows = []
    for i in range(300):
        said = [rng.choice(phrases) for _ in range(20)]
        rows.append((i, " ".join(w for p in said for w in (p if i % 2 else p[::-1])), i % 2))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, good) for i, _, good in rows if i < 200], "doc_id long, quality int")
    got = {r.doc_id: r.score >= 0.5 for r in judge_quality(docs, fit_quality(docs, labels)).collect()}
    assert sum(got[i] == bool(good) for i, _, good in rows[200:]) >= 95


def test_verdict_on_texts_left_out(spark):
    rng = random.Random(9)
    rows = [(i, made_up(rng, i % 4 > 0), i % 4 > 0) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, None), (901, "too few words", None)], "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(i, int(g)) for i, _, g in rows if i < 200] + [(900, None), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in judge_quality(docs, fit_quality(docs, labels)).collect()}
    assert all(got[i].kept == good for i, _, good in rows)
    assert got[900].base_failed and got[901].base_failed and not got[900].kept
    assert got[900].document.text is None
    unlearned = judge_quality(docs, fit_quality(docs, labels.limit(0))).collect()
    assert {r.score for r in unlearned} == {0.5}
    assert judge_quality(docs.limit(0), fit_quality(docs.limit(0), labels)).count() == 0
