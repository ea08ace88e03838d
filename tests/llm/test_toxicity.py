"""Toxicity scores on texts made up for the test and on held-out documents."""

from __future__ import annotations

import numpy as np
import pytest

from sightline.llm.toxicity import VOTERS, ToxicityModel, label_posteriors, score_toxicity, term_rates


def test_rates_count_words_and_their_beginnings():
    rates = term_rates("Clown clowns x")
    assert rates["clow"] == pytest.approx(2 / 103) and rates["clown "] == pytest.approx(1 / 103)
    assert term_rates(None) == {}


def test_voters_that_repeat_each_other_count_once():
    rng = np.random.default_rng(3)
    toxic = rng.random(2000) < 0.2
    fires = np.stack([np.where(toxic, rng.random(2000) < 0.7, rng.random(2000) < 0.05) for _ in range(4)], axis=1)
    copied = np.hstack([fires, *[fires[:, :1]] * 6]).astype(np.float32)
    marks = np.where(rng.random(2000) < 0.3, toxic, np.nan)
    wrong = np.mean((label_posteriors(copied, marks) > 0.5) != toxic)
    assert wrong < 0.06


def test_learns_from_marks_and_scores_any_text(spark):
    words = "the sun is out and people walk by a quiet river under old trees".split()
    rng = np.random.default_rng(1)
    rows, marks = [], []
    for i in range(200):
        text = list(rng.choice(words, 30))
        if i % 4 == 0:
            text[3:5] = ["blockhead", "nitwit"]
        rows.append((i, " ".join(text), "en"))
        marks.append((i, int(i % 4 == 0), 1))
    docs = spark.createDataFrame([*rows, (None, None, None), rows[0]], "doc_id long, text string, score string")
    labels = spark.createDataFrame([*marks, (0, None, None), marks[0]], "doc_id long, toxic int, score int")
    model = ToxicityModel.fit(docs, labels)
    asked = spark.createDataFrame([(0, "nitwit, you blockhead"), (1, "a quiet river"), (2, ""), (3, None)], "i int, text string")
    got = [r.s for r in asked.select("i", model.score("text").alias("s")).orderBy("i").collect()]
    assert got[0] > 0.5 > max(got[1:]) and got[2] == got[3]


def test_no_marks(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert docs.select(ToxicityModel.fit(docs, labels).score("text").alias("s")).first().s < 0.5


def test_terms_that_do_not_vote_still_count(spark):
    """Made-up insults, each in three toxic texts, are more than there are voters."""
    insults = [f"{a}{b}{c}o" for a in "bdfgklmnpr" for b in "aeiou" for c in "bdfgklmnprst"]
    rows = [(i, f"{insults[i % 600]} " * 5 + "you there") for i in range(1800)]
    rows += [(3000 + i, "quiet river under old trees you there") for i in range(1800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = ToxicityModel.fit(docs, docs.select("doc_id", (docs.doc_id < 3000).cast("int").alias("toxic")))
    assert len(insults) > VOTERS and all(model.weights[f"{i} "] > 0 for i in insults)


def test_empty_tables_and_very_long_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    model = ToxicityModel.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(model.score("text")).collect() == []
    long = spark.createDataFrame([("word " * 400_000,)], "text string")
    assert 0 <= long.select(model.score("text").alias("s")).first().s < 0.5


def test_held_out_documents(spark, data_root):
    found = score_toxicity(spark, f"{data_root}/sf0.1")
    marks = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    rows = found.where("held_out").join(marks, "doc_id").select("toxic", "predicted").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert np.mean(toxic) > 0.85 and np.mean(clean) < 0.01
