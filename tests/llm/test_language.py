"""Language identification on sentences written for the test and on held-out documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sightline.llm.language import (
    LanguageProfiles,
    bundle,
    identify_languages,
    ngram_counts,
)

SENTENCES = [
    ("en", "The weather is nice today and we will go for a walk in the park with the dog"),
    ("en", "She said that they would come back in the evening if the train was on time"),
    ("de", "Das Wetter ist heute schön und wir gehen mit dem Hund im Park spazieren"),
    ("de", "Sie sagte, dass sie am Abend zurückkommen, wenn der Zug pünktlich ist"),
    ("el", "Ο καιρός είναι ωραίος σήμερα και θα πάμε μια βόλτα στο πάρκο"),
]


def test_ngrams_fold_case_and_join_what_is_no_letter():
    assert [a.tolist() for a in ngram_counts("Ab, 12 aB")] == [a.tolist() for a in ngram_counts("ab ab")]
    assert len(ngram_counts("12 .. 3")[0]) == len(ngram_counts(None)[0]) == 0


def test_bundling_adds_up():
    (k, n), (m, o) = ngram_counts("abc"), ngram_counts("xyz")
    together = bundle([(np.concatenate([k, m]), np.concatenate([2 * n, o]))])[0]
    assert (together == 2 * bundle([(k, n)])[0] + bundle([(m, o)])[0]).all()


def test_new_sentences_nulls_and_other_columns(spark):
    docs = spark.createDataFrame([(l, t) for l, t in SENTENCES] + [(None, "ignored"), ("en", None)], "lang string, text string")
    profiles = LanguageProfiles.fit(docs)
    assert profiles.langs == ["de", "el", "en"]
    texts = ["we walk back to the park in the evening", "wir gehen heute im Park zurück", "σήμερα στο πάρκο", "", None, "123 !"]
    asked = spark.createDataFrame([(i, t, "x", 0.0) for i, t in enumerate(texts)], "i int, text string, lang string, score double")
    got = [r.p for r in asked.select("i", profiles.predict("text").alias("p")).orderBy("i").collect()]
    assert [p.lang for p in got] == ["en", "de", "el", "und", "und", "und"]
    assert all(0 <= p.score <= 1 for p in got) and [p.score for p in got[3:]] == [0, 0, 0]


def test_nothing_learned(spark):
    docs = spark.createDataFrame([(None, "text")], "lang string, text string")
    profiles = LanguageProfiles.fit(docs)
    assert docs.select(profiles.predict("text").alias("p")).first().p == ("und", 0.0)


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = identify_languages(spark, sf001)
    assert found.count() == docs.count()
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
