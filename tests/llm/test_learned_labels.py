"""Language and quality on documents that learning did not see, all made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm.language import WIDTHS, LanguageModel, fit_language, pool, predict_language
from orderlake.llm.quality_neighbours import fit_neighbours, score_by_neighbours

SYLLABLES = {"aa": ["ka", "lu", "mi", "to", "re"], "bb": ["sch", "ung", "ein", "der", "ö"], "cc": ["ción", "os", "ñe", "la", "que"]}


def made_up(rng, lang, words=80):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 3))) for _ in range(words))


def test_language_of_unseen_texts(spark):
    rng = random.Random(10)
    rows = [(i, made_up(rng, lang), lang) for i in range(360) for lang in [rng.choice("abc") * 2]]
    odd = [(900, None, "aa"), (901, "12 .. !", "bb"), (902, "", None), (904, "½ ² 12 Ⅷ", None), (903, made_up(rng, "cc", 20_000), None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows + odd], "doc_id long, text string, lang string, score int")
    model = fit_language(docs.where("doc_id < 240 or doc_id >= 900"))
    got = {r.doc_id: r for r in predict_language(docs, model).collect()}
    right = [got[i].lang_pred == lang for i, _, lang in rows[240:]]
    assert sum(right) / len(right) > 0.95
    assert [got[i].lang_pred for i in (900, 901, 902, 904, 903)] == ["und"] * 4 + ["cc"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert predict_language(docs.limit(0), fit_language(docs.limit(0))).count() == 0
    assert {r.lang_pred for r in predict_language(docs, fit_language(docs.limit(0))).collect()} == {"und"}


def test_pair_tables_equal_plain_convolution():
    model = LanguageModel.start(["aa", "bb"], seed=3)
    rows = np.random.default_rng(4).integers(0, 256, (5, 40)).astype(np.uint8)
    coded, spots = model.embedding[rows], 40 - max(WIDTHS) + 1
    plain = [
        [max(float((coded[n, at : at + width] * bank[:, :, f]).sum()) for at in range(spots)) for width, bank in zip(WIDTHS, model.filters) for f in range(bank.shape[2])]
        for n in range(len(rows))
    ]
    assert np.allclose(pool(rows, model.pairs()), plain, atol=1e-4)


def test_rare_language_is_learned(spark):
    rng = random.Random(12)
    rows = [(i, made_up(rng, "cc" if i % 1000 == 7 else "aa", 20), "cc" if i % 1000 == 7 else "aa") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert fit_language(docs, sample_rows=60).languages == ["aa", "cc"]


def test_neighbours_separate_unseen_texts(spark):
    rng = random.Random(11)
    rows = [(i, made_up(rng, "aa") if i % 3 else made_up(rng, "aa").replace(" ", "## "), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(900, None, None), (900, None, None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, g) for i, _, g in rows[:200]] + [(900, None), (None, 1)], "doc_id long, quality int")
    got = score_by_neighbours(docs, fit_neighbours(docs, labels, F.col("quality"), dimensions=8)).collect()
    assert len(got) == 302 and all(0 <= r.score <= 1 for r in got)
    score = {r.doc_id: r.score for r in got}
    assert all((score[i] >= 0.3) == (good == 1) for i, _, good in rows[200:])
    none = fit_neighbours(docs, labels.limit(0), F.col("quality"))
    assert {r.score for r in score_by_neighbours(docs, none).collect()} == {0.5}
