"""What the wording of descriptions tells: distinctive words, phrases and bursts.

Words are maximal runs of Unicode letters in lower case.  Each query counts words inside the
tasks that read the texts, in one pass, and stores those counts; totals are then taken from
the counts.  No word is left out, however rare or common.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import fields as fx
from sightline.session import checkpoint_root

# A word pair this much more common than expected comes by chance less than once in a thousand.
LEAST_SCORE = 10.83
# Words in at least this share of all texts have no bursts.
COMMON_SHARE = 0.5
BURST_STATE = (
    "array<struct<first_month:int,last_month:int,reports:bigint,strength:double>>"
)
# Numbers held at once while the months of many words are labelled.
CELLS = 4_000_000


def _words() -> F.Column:
    return fx.words_of(fx.field("value", fx.DESCRIPTION))


def _stored(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def shape_distinctive_words(lines: DataFrame) -> DataFrame:
    """How much more often a shape's reports use a word than all reports do.

    Returns shape, word, reports (of the shape that have the word) and lift, the word's share
    of the shape's reports divided by its share of all reports.
    """
    # The null word stands for the report itself.
    said = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(_words())))
    counts = _stored(
        lines.where(fx.is_well_formed("value"))
        .select(fx.clean_shape(fx.field("value", fx.SHAPE)).alias("shape"), said.alias("word"))
        .groupBy("shape", "word").agg(F.count(F.lit(1)).alias("reports"))
    )
    shapes = _stored(counts.where("word is null").select("shape", F.col("reports").alias("of_shape")))
    words = counts.where("word is not null")
    everywhere = _stored(words.groupBy("word").agg(F.sum("reports").alias("with_word")))
    total = shapes.agg(F.sum("of_shape")).first()[0] or 0
    share, general = F.col("reports") / F.col("of_shape"), F.col("with_word") / F.lit(total)
    return words.join(shapes, "shape").join(everywhere, "word").select("shape", "word", "reports", (share / general).alias("lift"))


def description_phrases(lines: DataFrame) -> DataFrame:
    """Pairs of neighbouring words that occur together more often than by chance.

    Returns word, next_word, occurrences, expected (if words followed each other at random)
    and score, the log-likelihood ratio of both.  Equal descriptions count once.
    """
    texts = lines.where(fx.is_well_formed("value")).select(
        F.regexp_replace(fx.field("value", fx.DESCRIPTION), r"\r\z", "").alias("text")
    ).distinct()
    words = texts.select(fx.words_of("text").alias("words")).where("size(words) > 1")
    pairs = words.select(F.inline(F.arrays_zip(
        F.slice("words", 1, F.size("words") - 1).alias("word"), F.slice("words", 2, F.size("words") - 1).alias("next_word")
    )))
    pairs = _stored(pairs.toDF("word", "next_word").groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("occurrences")))
    first = _stored(pairs.groupBy("word").agg(F.sum("occurrences").alias("begun")))
    second = _stored(pairs.groupBy("next_word").agg(F.sum("occurrences").alias("ended")))
    n = float(first.agg(F.sum("begun")).first()[0] or 0)
    k, r, c = (F.col(name).cast("double") for name in ("occurrences", "begun", "ended"))

    def cell(observed: F.Column, row: F.Column, column: F.Column) -> F.Column:
        return F.when(observed > 0, observed * F.log(observed / (row * column / n))).otherwise(0.0)

    score = 2 * (cell(k, r, c) + cell(r - k, r, n - c) + cell(c - k, n - r, c) + cell(n - r - c + k, n - r, n - c))
    return (
        pairs.join(first, "word").join(second, "next_word")
        .select("word", "next_word", "occurrences", (r * c / n).alias("expected"), score.alias("score"))
        .where((F.col("occurrences") > F.col("expected")) & (F.col("score") >= LEAST_SCORE))
    )


def bursting(gain: np.ndarray, start_cost: float) -> np.ndarray:
    """Which months burst, for each row of ``gain``: what a month would save if it did.

    The labelling with the most gain, less ``start_cost`` for each burst, wins, and of equal
    ones that with the fewest bursting months.  A table of the best way to end each month in
    either state is filled forwards and read backwards.
    """
    rows, months = gain.shape
    calm, burst = (np.zeros(rows), np.zeros(rows)), (np.full(rows, -np.inf), np.zeros(rows))
    from_burst, stays = np.zeros(gain.shape, bool), np.zeros(gain.shape, bool)

    def better(a: tuple, b: tuple) -> np.ndarray:
        return (a[0] > b[0]) | (a[0] == b[0]) & (a[1] < b[1])

    for m in range(months):
        started = calm[0] - start_cost, calm[1]
        stays[:, m], from_burst[:, m] = better(burst, started), better(burst, calm)
        calm, burst = (
            tuple(np.where(from_burst[:, m], b, a) for a, b in zip(calm, burst, strict=True)),
            (np.where(stays[:, m], burst[0], started[0]) + gain[:, m], np.where(stays[:, m], burst[1], started[1]) + 1),
        )
    state, out = better(burst, calm), np.zeros(gain.shape, bool)
    for m in range(months - 1, -1, -1):
        out[:, m] = state
        state = np.where(state, stays[:, m], from_burst[:, m])
    return out


def word_bursts(lines: DataFrame) -> DataFrame:
    """Periods in which a word was reported unusually often.

    Returns word, first_month, last_month, reports and strength (how much better the burst
    explains its months than the word's usual share).  A month is that of reported_at, and
    equal lines count once.  In a burst a word is twice as common as usual.  A burst must
    outweigh the logarithm of the number of months.  Words in half of all texts have none.
    """
    month = F.trunc(fx.calendar_date(fx.coerce_date(fx.field("value", fx.REPORTED_AT))), "month")
    said = F.explode(F.concat(F.array(F.lit(None).cast("string")), F.array_distinct(_words())))
    texts = lines.where(fx.is_well_formed("value")).select("value").distinct()
    counts = _stored(
        texts.select(F.unix_date(month).alias("month"), said.alias("word")).where("month is not null")
        .groupBy("word", "month").agg(F.count(F.lit(1)).alias("reports"))
    )
    # At most one row for each month of the calendar.
    calendar = sorted(tuple(r) for r in counts.where("word is null").select("month", "reports").collect())
    months = np.array([m for m, _ in calendar], np.int64)
    texts_in = np.array([n for _, n in calendar], float)

    @F.arrow_udf(BURST_STATE)
    def bursts(series: pa.Array) -> pa.Array:
        out: list = []
        step = max(1, CELLS // max(1, len(months)))
        for at in range(0, len(series), step):
            part = series.slice(at, step)
            held, sizes = part.flatten(), part.value_lengths().to_numpy()
            reports = np.zeros((len(part), len(months)))
            rows = np.repeat(np.arange(len(part)), sizes)
            reports[rows, np.searchsorted(months, held.field("month").to_numpy())] = held.field("reports").to_numpy()
            p = (reports.sum(axis=1) / texts_in.sum())[:, None]
            gain = reports * math.log(2) + (texts_in - reports) * (np.log(1 - 2 * p) - np.log(1 - p))
            labels = np.pad(bursting(gain, math.log(len(months))), ((0, 0), (1, 1))).astype(np.int8)
            found: list = [[] for _ in range(len(part))]
            steps = np.diff(labels, axis=1)
            for (row, first), (_, end) in zip(np.argwhere(steps == 1), np.argwhere(steps == -1), strict=True):
                found[row].append({
                    "first_month": months[first], "last_month": months[end - 1],
                    "reports": int(reports[row, first:end].sum()), "strength": gain[row, first:end].sum(),
                })
            out += found
        return pa.array(out, pa.list_(pa.struct([
            ("first_month", pa.int32()), ("last_month", pa.int32()), ("reports", pa.int64()), ("strength", pa.float64()),
        ])))

    series = F.collect_list(F.struct("month", "reports")).alias("series")
    words = counts.where("word is not null").groupBy("word").agg(series, F.sum("reports").alias("total"))
    rare = words.where(F.col("total") < COMMON_SHARE * float(texts_in.sum()))
    return rare.select("word", F.inline(bursts("series"))).select(
        "word", F.date_from_unix_date("first_month").alias("first_month"),
        F.date_from_unix_date("last_month").alias("last_month"), "reports", "strength",
    )
