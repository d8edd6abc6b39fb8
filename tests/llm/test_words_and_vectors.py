"""Spelling variants, languages and hard negatives against plain versions. All words, texts and vectors are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradwise.llm import hard_negatives, spelling
from gradwise.llm.language import fit_language_model, identify_language


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_letter_runs_of_odd_texts(spark):
    texts = [(1, "Ärger IMMENSE-immense3letters"), (2, None), (3, ""), (4, "short x" * 3), (None, "mañanitas")]
    runs = spelling.letter_runs(spark.createDataFrame(texts, "doc_id long, text string"))
    assert sorted((r.word, r.doc_id) for r in runs.collect() if r.doc_id) == [("immense", 1), ("immense", 1), ("letters", 1)]
    assert runs.filter("doc_id is null").first().word == "mañanitas"
    assert spelling.spelling_variants(runs.limit(0)).count() == 0


def test_languages_of_held_out_and_odd_texts(spark):
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "er"], "cc": ["ção", "nh", "a"]}
    rng = random.Random(2)
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, rng.randint(3, 60)), lang) for i in range(300) for lang in [sorted(syllables)[i % 3]]]
    rows += [(1000, rows[0][1], "aa")] * 50 + [(1001, None, "aa"), (1002, "12 + 3", "bb"), (1003, text("cc", 5), None)]
    odd = [(2000, None, None), (2001, "", "aa"), (2002, "42!", "x"), (2003, text("bb", 300_000), "x"), (None, "SCHUNGER", "x")]
    docs = "doc_id long, text string, lang string"
    frame = spark.createDataFrame(rows, docs)
    model = fit_language_model(frame.filter("doc_id is null or doc_id % 4 > 0"), per_language=60)
    got = identify_language(frame.filter("doc_id < 300 and doc_id % 4 = 0"), model).collect()
    assert len(got) == 75 and sum(r.language == sorted(syllables)[r.doc_id % 3] for r in got) >= 74
    found = {r.doc_id: r for r in identify_language(spark.createDataFrame(odd, docs), model).collect()}
    assert {k: r.language for k, r in found.items()} == {2000: "und", 2001: "und", 2002: "und", 2003: "bb", None: "bb"}
    assert found[2000].confidence == 0 and not found[2000].reliable and found[2003].reliable
    assert found[None].confidence < found[2003].confidence <= 1
    assert identify_language(frame.limit(0), model).count() == 0
    untaught = identify_language(frame, fit_language_model(frame.limit(0)))
    assert {(r.language, r.confidence) for r in untaught.collect()} == {("und", 0.0)} and untaught.count() == len(rows)


@pytest.mark.parametrize("block", [1 << 25, 2000])
def test_hard_negatives_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rng = np.random.default_rng(3)
    x = np.repeat(rng.normal(size=(12, 6)), 20, 0) + rng.normal(size=(240, 6)) * 0.5
    x[100:130] = x[100]  # copies
    rows = [(i, v.tolist(), int(rng.integers(4)), "x") for i, v in enumerate(x)]
    odd = [(300, None, 1, "x"), (310, [1.0, float("nan")], 1, "x"), (320, [None] * 6, 1, "x"), (330, [1.0] * 6, None, "x"), (None, [1.0] * 6, 1, "x"), (340, [0.0] * 6, 2, "x"), (350, [2.0, 1.0], 2, "x")]
    frame = spark.createDataFrame(rows + odd + rows[:9], "vec_id long, embedding array<double>, label int, row string")
    kept = {r[0]: (np.floor(256 * np.array(r[1] + [0.0] * (6 - len(r[1])))), r[2]) for r in rows + odd[5:]}
    want = []
    for a in (i for i in kept if i % 10 == 0):
        score = {i: int(kept[a][0] @ v) for i, (v, _) in kept.items() if i != a}
        best = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in best if kept[i][1] == kept[a][1]][:5]:
            hard = [i for i in best if kept[i][1] != kept[a][1] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            want += [(a, p, k, i, score[p], score[i]) for k, i in enumerate(hard, 1)]
    got = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == sorted(want) and len(want) > 100
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0
