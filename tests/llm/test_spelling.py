import random
from collections import Counter

from orderlake.llm import spelling
from orderlake.llm.spelling import letter_runs, spelling_variants

LETTERS = "abcdeé"


def one_slip(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def expected(occurrences, shortest=6, least=5, ratio=5):
    counts = {w: n for w, n in Counter(occurrences).items() if w and len(w) >= shortest and n >= least}
    near = {w: [x for x in counts if one_slip(w, x)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= ratio * counts[word]:
            form[word] = best

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_variants_match_a_comparison_of_all_words(spark):
    rng = random.Random(1)
    words = {"".join(rng.choice(LETTERS) for _ in range(rng.choice((5, 6, 6, 7, 7, 8)))) for _ in range(150)}
    for word in sorted(words)[:60]:  # slips of every kind, at every place
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1 :]}
    rows = [w for w in sorted(words) for _ in range(rng.choice((1, 5, 6, 30, 160, 900)))]
    # A chain of forms, ties for the best form, and the longest word.
    rows += ["chaina"] * 5 + ["chainab"] * 25 + ["chainabb"] * 125 + ["chainabbb"] * 625
    rows += ["tiewor"] * 5 + ["atiewor"] * 25 + ["tieworz"] * 25 + ["z" * 3000] * 5 + ["z" * 3001] * 25
    rows += [None, "", "a"]
    df = spark.createDataFrame([(w, "x") for w in rows], "token string, word string")
    got = spelling_variants(df, "token")
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = expected(rows)
    assert set(map(tuple, got.collect())) == want
    assert ("chaina", "chainab", "chainabbb", 5, 1, 25) in want and ("tiewor", "atiewor", "atiewor", 5, 2, 25) in want


def test_exploded_keys_are_never_broadcast(spark, capsys, monkeypatch):
    monkeypatch.setattr(spelling, "stored", lambda df, name: df)
    spelling.near_words(spark.range(100).selectExpr("concat('letters', id) AS word"), 6).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_no_words_give_no_groups(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÉTÉ Don't STOP\n x2y", 7), (2, None, 7), (2, "a", 7), (None, "", 7)], "doc_id long, text string, word int")
    got = sorted((r.doc_id, r.word) for r in letter_runs(docs).collect())
    assert got == sorted([(1, "ÉtÉ"), (1, "don"), (1, "t"), (1, "stop"), (1, "x"), (1, "y"), (2, "a")])
