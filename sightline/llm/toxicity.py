"""Toxicity scores from weak supervision.

1. Words and word beginnings that are more frequent in texts marked toxic become
   voters: lexicon voters (whole words) and pattern voters (beginnings).  A voter
   fires on a text in which its term is about as frequent as in toxic texts.
2. A generative label model estimates how often each voter fires on toxic and on
   clean texts, and how strongly voters repeat each other.  Annotators' marks count
   as one more, very reliable voter, which abstains on texts without a mark.  The
   model gives every training text a posterior probability of being toxic.
3. A linear classifier on the terms' rates learns these posteriors, and scores any
   text by adding up what its words contribute.  The most telling terms have weights
   of their own; each further one shares its weight with terms of similar rank.

The training sample is bounded by MARKED_TEXTS and UNMARKED_TEXTS.  Scoring reads
every whole text.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.language import held_out
from sightline.operators.components import stored
from sightline.sources.tables import table_path

# Bounds of the training sample, and the tasks that hold it.
MARKED_TEXTS = 15_000
UNMARKED_TEXTS = 5_000
SAMPLE_TASKS = 16
# So many terms vote and have a weight of their own.
VOTERS = 512
# Further terms share a weight: so many weights for each doubling of the rank.
SHARED_WEIGHTS = 2
# A term must occur in so many toxic training texts.
LEAST_TEXTS = 3
# It must be so many times as common among toxic texts as among clean ones.
LEAST_LIFT = 4
# Lengths of the word beginnings; a whole word ends in a space.
BEGINNINGS = (4, 5, 6)
# Added to a text's number of words, so that one word in a short text says little.
EXTRA_WORDS = 100
# How often an annotator's mark is taken to be wrong.
MARK_ERROR = 0.001
WORD = re.compile(r"[^\W\d_]+")
REMEMBERED_WORDS = 500_000


def word_terms(word: str) -> list[str]:
    return [word[:n] for n in BEGINNINGS if len(word) >= n] + [word + " "]


def term_rates(text: str | None) -> dict[str, float]:
    """How much of a text each of its terms makes up."""
    words = Counter(WORD.findall((text or "").lower()))
    counts: dict[str, float] = defaultdict(float)
    share = 1 / (words.total() + EXTRA_WORDS)
    for word, n in words.items():
        for term in word_terms(word):
            counts[term] += n * share
    return counts


def training_sample(docs: DataFrame, marks: DataFrame) -> DataFrame:
    """``text`` and ``toxic`` (null without a mark) of a bounded sample.

    The sample holds the rows whose hashed ids sort first.  Of an id with several
    marks the highest counts.  The broadcast ids are bounded by the two parameters.
    """
    def first(rows: DataFrame, bound: int) -> DataFrame:
        return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound)

    marked = marks.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    unmarked = docs.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    ids = first(marked, MARKED_TEXTS).unionByName(first(unmarked, UNMARKED_TEXTS))
    ids = ids.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "toxic")


def _term_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each term and its summed rates, for toxic and clean texts."""
    texts = (Counter(), Counter())
    rates = (defaultdict(float), defaultdict(float))
    for batch in batches:
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            for term, rate in term_rates(text).items():
                texts[toxic][term] += 1
                rates[toxic][term] += rate
    terms = list(texts[0].keys() | texts[1].keys())
    yield pa.RecordBatch.from_pydict({
        "term": pa.array(terms, pa.string()),
        "clean_texts": pa.array([texts[0][t] for t in terms], pa.int64()),
        "toxic_texts": pa.array([texts[1][t] for t in terms], pa.int64()),
        "clean_rate": pa.array([rates[0].get(t, 0.0) for t in terms], pa.float64()),
        "toxic_rate": pa.array([rates[1].get(t, 0.0) for t in terms], pa.float64()),
    })


def telling_terms(sample: DataFrame) -> list[tuple[str, float]]:
    """The terms typical of texts marked toxic, most telling first, with their mean rates in them.

    The sample bounds their number.
    """
    marked = sample.where("toxic is not null").select("text", F.when(F.col("toxic") > 0, 1).otherwise(0))
    sums = marked.mapInArrow(
        _term_sums, "term string, clean_texts long, toxic_texts long, clean_rate double, toxic_rate double"
    ).groupBy("term").agg(*(F.sum(c).alias(c) for c in ("clean_texts", "toxic_texts", "clean_rate", "toxic_rate")))
    counts = sample.agg(
        F.count_if(F.col("toxic") > 0).alias("toxic"), F.count_if(F.col("toxic") <= 0).alias("clean")
    ).first()
    toxic, clean = max(1, counts.toxic), max(1, counts.clean)
    excess = F.col("toxic_rate") / toxic - F.col("clean_rate") / clean
    rows = (
        sums.where(F.col("toxic_texts") >= LEAST_TEXTS)
        .where(F.col("toxic_texts") / toxic >= LEAST_LIFT * F.col("clean_texts") / clean)
        .withColumn("score", excess / F.sqrt(F.col("toxic_rate") + F.col("clean_rate")))
        .where("score > 0").orderBy(F.desc("score"), "term").collect()
    )
    return [(r.term, r.toxic_rate / r.toxic_texts) for r in rows]


def weight_place(rank: int) -> int:
    """Which weight of the classifier belongs to the term of this rank (from 0)."""
    return rank if rank < VOTERS else VOTERS + int(SHARED_WEIGHTS * math.log2(rank / VOTERS))


def label_posteriors(fires: np.ndarray, marks: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior probability of being toxic for each text.

    ``fires`` is texts x voters, ``marks`` 1, 0 or nan.  Expectation maximisation
    fits each voter's firing rate on either class.  A voter's say is divided by how
    many others repeat it, measured by the correlation of their votes within a class.
    """
    marked = ~np.isnan(marks)
    prior = np.clip(np.mean(marks[marked]) if marked.any() else 0.5, 0.01, 0.99)
    mark_odds = np.where(marked, np.log((1 - MARK_ERROR) / MARK_ERROR) * np.where(marks > 0, 1, -1), 0)
    p = np.where(marked, np.where(marks > 0, 1 - MARK_ERROR, MARK_ERROR), prior)
    for _ in range(rounds):
        toxic = (p @ fires + prior * 0.1) / (p.sum() + 1)
        clean = ((1 - p) @ fires + prior * 0.01) / ((1 - p).sum() + 1)
        rest = fires - np.outer(p, toxic) - np.outer(1 - p, clean)
        spread = np.sqrt((rest**2).sum(0)) + 1e-9
        together = np.clip(rest.T @ rest / np.outer(spread, spread), 0, 1)
        say = 1 / np.maximum(1, (together**2).sum(0))
        toxic, clean = np.clip(toxic, 1e-4, 0.9999), np.clip(clean, 1e-4, 0.9999)
        if_fires = say * np.log(toxic / clean)
        if_not = say * np.log((1 - toxic) / (1 - clean))
        odds = np.log(prior / (1 - prior)) + mark_odds + fires @ (if_fires - if_not) + if_not.sum()
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        prior = np.clip(p.mean(), 0.001, 0.999)
    return p


def fit_linear(rates: np.ndarray, target: np.ndarray, penalty: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method; the last weight is the bias."""
    x = np.hstack([rates, np.ones((len(rates), 1), rates.dtype)])
    w = np.zeros(x.shape[1])
    ridge = np.append(np.full(x.shape[1] - 1, penalty), 1e-6)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = np.maximum(p * (1 - p), 1e-4)
        step = np.linalg.solve((x.T * curve) @ x + np.diag(ridge), x.T @ (p - target) + ridge * w)
        w = w - step
    return w


@dataclass
class ToxicityModel:
    """What each term adds to a text's log odds per unit of its rate, and the bias."""

    weights: dict[str, float]
    bias: float

    @classmethod
    def fit(cls, docs: DataFrame, marks: DataFrame) -> ToxicityModel:
        """Learn from ``docs`` (doc_id, text) and ``marks`` (doc_id, toxic).

        Without a toxic mark nothing is learned, and every text scores the same, low.
        """
        sample = stored(training_sample(docs, marks).repartition(SAMPLE_TASKS))
        terms = telling_terms(sample)
        if not terms:
            return cls({}, -5.0)
        places = {term: weight_place(i) for i, (term, _) in enumerate(terms)}

        @F.arrow_udf("struct<place: array<int>, rate: array<double>>")
        def found(texts: pa.Array) -> pa.Array:
            rows = []
            for text in texts:
                row: dict[int, float] = defaultdict(float)
                for term, rate in term_rates(text.as_py()).items():
                    if term in places:
                        row[places[term]] += rate
                rows.append(row)
            return pa.array(
                [{"place": list(r), "rate": list(r.values())} for r in rows],
                pa.struct([("place", pa.list_(pa.int32())), ("rate", pa.list_(pa.float64()))]),
            )

        rows = sample.select("toxic", found("text").alias("found")).collect()
        rates = np.zeros((len(rows), max(places.values()) + 1), np.float32)
        for i, r in enumerate(rows):
            rates[i, r.found.place] = r.found.rate
        marks_ = np.array([np.nan if r.toxic is None else float(r.toxic > 0) for r in rows])
        typical = np.array([rate for _, rate in terms[:VOTERS]], np.float32)
        posterior = label_posteriors((rates[:, :VOTERS] >= typical / 2).astype(np.float32), marks_)
        w = fit_linear(rates * 100, posterior)
        return cls({t: 100 * float(w[i]) for t, i in places.items()}, float(w[-1]))

    def score(self, text: Column | str) -> Column:
        """Probability from 0 to 1 that a text is toxic; a null text counts as empty."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            odds = np.empty(len(texts))
            known: dict[str, float] = {}
            for i, text in enumerate(texts):
                words = WORD.findall((text.as_py() or "").lower())
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                for word in set(words).difference(known):
                    known[word] = sum(weights.get(t, 0.0) for t in word_terms(word))
                odds[i] = bias + sum(map(known.__getitem__, words)) / (len(words) + EXTRA_WORDS)
            return pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

        return score_texts(text)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity from its text alone.

    Learns from the documents that are not held out and their marks.  Returns
    doc_id, held_out, score and predicted (1 from a score of 0.5), one row per
    input row.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    marks = spark.read.parquet(table_path(data_dir, "labels"))
    model = ToxicityModel.fit(docs.where(~held_out()), marks.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
