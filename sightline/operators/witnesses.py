"""Reports by different witnesses of one event.

Witnesses of one event write down other days, towns, shapes and words.  No field decides by
itself, so their agreement is weighed (probabilistic record linkage):

1. Reports become candidates if they lie at most a day apart in one state, and share their
   town or one of three words.  The words are those with the smallest hashes, so that similar
   texts tend to have the same.
2. Candidates of one key are sorted by wording, and each is compared with the next few.  The
   work therefore grows with the reports and not with the square of a busy place's reports.
   Reports of one state and a few days lie together, so a pair found under several keys is
   recognised where it is made, and pairs are never sent between tasks.
3. Each pair gets a pattern: how well town, day, shape, duration and wording agree.  There are
   at most a few hundred patterns.  From their counts, expectation maximisation learns how
   often each level of agreement occurs among pairs of one event and among other pairs.
4. Pairs that are more likely than not of one event, by a set margin, are linked.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import fields as fx
from sightline.operators.components import connected_components, stored_small
from sightline.operators.waves import with_us_town

# Smallest word hashes kept of each description, and how many of them make candidates.
SKETCH, KEY_WORDS = 16, 3
# Reports that each one is compared with per key.
NEXT = 8
# Days whose reports are compared in one task (an even number), and reports per task.
BLOCK_DAYS, TASK_REPORTS = 8, 20_000
LEAST_PROBABILITY = 0.9
# Levels of agreement; a missing value speaks neither for nor against.
MISSING, DIFFERENT, NEAR, SAME = range(4)
FIELDS = 5  # town, day, shape, duration and words
ROUNDS = 200


def witness_reports(lines: DataFrame, state_codes: DataFrame) -> DataFrame:
    """One row per report text with a US town and a day, at its first position, with a number.

    Resubmitted texts come from one witness and so count once.
    """
    shape = F.lower(fx.clean_shape(fx.field("value", fx.SHAPE)))
    words = F.array_distinct(fx.words_of(fx.field("value", fx.DESCRIPTION)))
    report = with_us_town(lines, state_codes).select(
        F.md5(F.col("value").cast("binary")).alias("id"), F.struct("source_file", "line_offset").alias("position"),
        "state", "town", F.unix_date(fx.calendar_date(fx.coerce_date(fx.field("value", fx.SIGHTED_AT)))).alias("day"),
        F.when(~shape.isin("", "none", "unknown"), shape).alias("shape"),
        fx.duration_seconds(fx.field("value", fx.DURATION)).alias("seconds"),
        F.slice(F.array_sort(F.transform(words, lambda w: F.shiftright(F.xxhash64(w), 32).cast("int"))), 1, SKETCH).alias("sketch"),
    ).where("day is not null")
    values = ["state", "town", "day", "shape", "seconds", "sketch"]
    first = report.groupBy("id").agg(F.min("position").alias("position"), *[F.first(c).alias(c) for c in values])
    return stored_small(first.withColumn("number", F.monotonically_increasing_id()))


def _level(same: Column, near: Column) -> Column:
    return F.when(same, SAME).when(near, NEAR).when(same.isNotNull(), DIFFERENT).otherwise(MISSING)


def _block(day: Column) -> Column:
    return F.floor(day / BLOCK_DAYS)


def candidate_pairs(reports: DataFrame) -> DataFrame:
    """(a, b), the numbers of two reports, and the pattern of their agreement, for all candidates.

    A pattern holds the level of each field as a digit to base 4.
    """
    day = F.col("day")
    # A block also gets the reports of the day before and the day after it.
    blocks = F.array_distinct(F.array(_block(day - 1), _block(day), _block(day + 1)))
    tasks = reports.count() // TASK_REPORTS + 1
    placed = reports.drop("position").withColumn("block", F.explode(blocks)).repartition(tasks, "state", "block")
    # Two-day spans that begin on even and on odd days hold all neighbouring days.
    starts = F.array(*[2 * F.floor((day + shift) / 2) - shift for shift in (0, 1)])
    shared = F.concat(F.array("town"), F.transform(F.slice("sketch", 1, KEY_WORDS), lambda h: h.cast("string")))
    keyed = placed.withColumn("start", F.explode(starts)).where(
        (_block(F.col("start")) == F.col("block")) | (_block(F.col("start") + 1) == F.col("block"))
    ).withColumn("key", F.explode(shared))
    report = F.struct("number", "town", "day", "shape", "seconds", "sketch")
    alike = Window.partitionBy("state", "block", "start", "key").orderBy("sketch", "id")
    following = F.array_compact(F.array(*[F.lead(report, i).over(alike) for i in range(1, NEXT + 1)]))
    pairs = keyed.select("state", "block", report.alias("x"), following.alias("others")).select(
        "state", "block", "x", F.explode("others").alias("y")
    # Each pair belongs to the block of its earlier day.
    ).where(_block(F.least("x.day", "y.day")) == F.col("block"))
    ratio = F.try_divide(F.greatest("x.seconds", "y.seconds"), F.least("x.seconds", "y.seconds"))
    ratio = F.when(F.col("x.seconds").isNotNull() & F.col("y.seconds").isNotNull(), ratio)
    common = F.size(F.array_intersect("x.sketch", "y.sketch"))
    known = F.least(F.size("x.sketch"), F.size("y.sketch"))
    pairs = pairs.select("*", ratio.alias("ratio"), F.when(known > 0, common / known).alias("common"))
    ratio, common = F.col("ratio"), F.col("common")
    levels = [
        _level(F.col("x.town") == F.col("y.town"), F.levenshtein("x.town", "y.town", 2) >= 0),
        _level(F.col("x.day") == F.col("y.day"), F.lit(False)),
        _level(F.col("x.shape") == F.col("y.shape"), F.lit(False)),
        _level(ratio <= 1.25, ratio <= 3),
        _level(common >= 0.5, common >= 0.25),
    ]
    return pairs.select(
        "state", "block", F.least("x.number", "y.number").alias("a"), F.greatest("x.number", "y.number").alias("b"),
        sum(level * 4 ** place for place, level in enumerate(levels)).alias("pattern"),
    ).distinct().select("a", "b", "pattern")


def match_probabilities(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How likely pairs of each pattern (a level for each field) are of one event.

    Fields are taken to agree independently, given that a pair is of one event or is not.
    """
    known = patterns != MISSING
    levels = np.arange(DIFFERENT, SAME + 1)
    # To begin with, agreement speaks for one event.
    match = np.tile([0.1, 0.3, 0.6], (patterns.shape[1], 1))
    other = np.tile([0.7, 0.2, 0.1], (patterns.shape[1], 1))
    share, place = 0.1, np.maximum(patterns - DIFFERENT, 0)
    for _ in range(ROUNDS):
        fields = np.arange(patterns.shape[1])
        for_match = share * np.where(known, match[fields, place], 1.0).prod(axis=1)
        for_other = (1 - share) * np.where(known, other[fields, place], 1.0).prod(axis=1)
        probability = for_match / (for_match + for_other)
        share = np.average(probability, weights=counts)
        for weights, table in ((counts * probability, match), (counts * (1 - probability), other)):
            seen = np.stack([((patterns == level) * weights[:, None]).sum(axis=0) for level in levels], axis=1) + 0.01
            table[:] = seen / seen.sum(axis=1, keepdims=True)
    return probability


def witness_events(lines: DataFrame, state_codes: DataFrame, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """Reports that seem to be of one event, from two witnesses or more.

    Returns event_id (the same for all of them), source_file and line_offset (a text's first
    position), state, town, day, shape, and witnesses, the number of different texts.
    """
    reports = witness_reports(lines, state_codes)
    pairs = stored_small(candidate_pairs(reports))
    # At most four levels for each of five fields.
    seen = pairs.groupBy("pattern").count().collect()
    if not seen:
        return _events(reports, pairs.select("a", "b"))
    patterns = np.array([[row["pattern"] // 4 ** place % 4 for place in range(FIELDS)] for row in seen])
    likely = match_probabilities(patterns, np.array([row["count"] for row in seen], float)) >= least_probability
    chosen = [row["pattern"] for row, is_likely in zip(seen, likely) if is_likely]
    return _events(reports, pairs.where(F.col("pattern").isin(chosen)).select("a", "b"))


def _events(reports: DataFrame, links: DataFrame) -> DataFrame:
    members = reports.join(connected_components(links).withColumnRenamed("id", "number"), "number")
    events = stored_small(members.groupBy("component").agg(F.min("id").alias("event_id"), F.count(F.lit(1)).alias("witnesses")))
    return members.join(events, "component").select(
        "event_id", "position.source_file", "position.line_offset", "state", "town",
        F.date_from_unix_date("day").alias("day"), "shape", "witnesses",
    )
