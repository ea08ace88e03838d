"""Source weights, budgets and the documents in the mix."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sightline.llm.mixing import mix_sources, temperature, word_count


@pytest.fixture(scope="module")
def docs(spark):
    """Three sources of very different sizes, and documents without source or text."""
    rows = [(i, "w " * (1 + i % 7) + "w", "big" if i % 10 else "small" if i % 100 else "tiny", "x") for i in range(3000)]
    return spark.createDataFrame([*rows, (3001, "a b", None, "x"), (3002, None, "tiny", "x"), (3003, "", None, None)],
                                 "doc_id long, text string, source string, tokens string").cache()


def test_every_document_once_and_no_source_too_often(docs):
    mixed = mix_sources(docs, most_repeats=3.0)
    assert mixed.columns == [*docs.columns, "mix_pass", "mix_order"]
    assert mixed.where("mix_pass = 1").count() == docs.count()
    tokens = word_count("text")
    rows = mixed.groupBy("source").agg((F.sum(tokens) / F.sum(F.when(F.col("mix_pass") == 1, tokens))).alias("r")).collect()
    repeats = {r.source: r.r for r in rows}
    assert repeats["big"] == 1 and 2 < repeats[None] <= 3 and 1 < repeats["small"] < repeats["tiny"] <= 3


def test_repeats_follow_the_exponent(docs):
    mixed = mix_sources(docs.where("source is not null"), most_repeats=2.5)
    tokens = word_count("text")
    rows = {r.source: r for r in mixed.groupBy("source").agg(
        F.sum(tokens).alias("all"), F.sum(F.when(F.col("mix_pass") == 1, tokens)).alias("own")).collect()}
    exponent = 1 - math.log(2.5) / math.log(rows["big"].own / rows["tiny"].own)
    wanted = (rows["big"].own / rows["small"].own) ** (1 - exponent)
    assert rows["small"].all / rows["small"].own == pytest.approx(wanted, rel=0.02)


def test_every_stretch_of_the_order_has_the_same_weights(docs):
    mixed = mix_sources(docs.where("source is not null"), most_repeats=2.5)
    rows = mixed.withColumn("tokens", word_count("text")).orderBy("mix_order").collect()
    assert 0 <= rows[0].mix_order and rows[-1].mix_order <= 1
    assert len({r.mix_order for r in rows}) == len(rows)
    total = sum(r.tokens for r in rows)
    weight = sum(r.tokens for r in rows if r.source == "small") / total
    for start in range(0, len(rows), len(rows) // 4):
        part = rows[start:start + len(rows) // 4]
        if len(part) > 100:
            assert sum(r.tokens for r in part if r.source == "small") / sum(r.tokens for r in part) == pytest.approx(weight, rel=0.35)
    first = {}
    for r in rows:
        assert r.mix_pass == first.get(r.doc_id, 0) + 1
        first[r.doc_id] = r.mix_pass


def test_repeated_rows_and_very_long_texts(spark):
    """A repeated row stays repeated, and a text longer than all others together is kept."""
    rows = [(i, "a b c", "many") for i in range(50)] * 2 + [(100, "w " * 300_000, "long")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    once = mixed.where("mix_pass = 1").groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in once} == {**dict.fromkeys(range(50), 2), 100: 1}


def test_target_entropy(spark):
    sizes = [1000, 100, 10]
    sources = spark.createDataFrame([(n,) for n in sizes], "tokens long")
    exponent = temperature(sources, None, 0.9)
    weights = [n**exponent / sum(m**exponent for m in sizes) for n in sizes]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.9, abs=1e-4)
    assert temperature(sources, None, 5.0) == 0 or temperature(sources, None, 5.0) < 1e-6
    assert temperature(sources, None, 0.0) == 1


def test_no_documents(docs):
    assert mix_sources(docs.limit(0)).collect() == []
