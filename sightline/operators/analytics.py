"""Reports by shape, state and year, built on the parsed report table.

All inputs are typed reports (see ``parse_reports``).  Each count is a
partial-then-final hash aggregation.  Window functions and self-joins run
only on aggregated rows (a few per state, year or shape), never on report
rows, so no single task ever holds the reports of one hot state or shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.functions import fields as fx
from sightline.operators.cleaning import filter_us_states, with_report_year, with_sight_year, with_state
from sightline.operators.counting import top_k
from sightline.session import checkpoint_root


def _count(col_name: str = "report_count"):
    return F.count(F.lit(1)).alias(col_name)


def reports_per_reported_year(reports: DataFrame) -> DataFrame:
    """Reports per year reported, worldwide; rows without a year drop."""
    return (
        reports.transform(with_report_year)
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(_count())
    )


def state_sighted_year_counts(reports: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Reports per US state and year of sighting (not year reported)."""
    keyed = (
        reports.transform(with_sight_year)
        .transform(with_state)
        .where(F.col("sight_year").isNotNull() & F.col("state").isNotNull())
    )
    counts = keyed.groupBy("state", "sight_year").agg(_count())
    return filter_us_states(counts, state_codes)


def non_us_place_codes(keyed: DataFrame, state_codes: DataFrame) -> DataFrame:
    """State parts of keyed rows that are not US states, with their counts.

    ``keyed`` holds rows with both a year and a state.  DC, territories,
    provinces, lower-case codes and '' all appear here.
    """
    counts = keyed.groupBy("state").agg(_count())
    return counts.join(state_codes, counts["state"] == state_codes["code"], "left_anti")


def shape_year_counts(reports: DataFrame) -> DataFrame:
    """Reports per shape and year reported, worldwide."""
    return (
        reports.transform(with_report_year)
        .where(F.col("year").isNotNull())
        .groupBy("shape", "year")
        .agg(_count())
    )


def shape_share_by_year(reports: DataFrame) -> DataFrame:
    """Each shape's share of its year's reports; shares of a year sum to 1."""
    counts = shape_year_counts(reports)
    per_year = Window.partitionBy("year")
    return counts.withColumn(
        "share", F.col("report_count") / F.sum("report_count").over(per_year)
    )


def shape_first_year(reports: DataFrame) -> DataFrame:
    """First and last four-digit year each shape was reported, and how many
    distinct such years it has."""
    years = reports.transform(with_report_year).where(fx.is_four_digit_year("year"))
    return (
        years.select("shape", "year")
        .distinct()
        .groupBy("shape")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count(F.lit(1)).alias("years"),
        )
    )


def shape_spelling_variants(reports: DataFrame) -> DataFrame:
    """Shapes that differ only by letter case, grouped by their lower case.

    Counts are first summed per exact shape, so the per-fold step sees one
    row per spelling, never the reports themselves.
    """
    per_shape = reports.groupBy("shape").agg(_count())
    return (
        per_shape.withColumn("folded", F.lower("shape"))
        .groupBy("folded")
        .agg(
            F.array_sort(F.collect_list("shape")).alias("spellings"),
            F.sum("report_count").alias("report_count"),
        )
        .where(F.size("spellings") >= 2)
    )


def description_length_by_shape(lines: DataFrame) -> DataFrame:
    """Description length (code points of field 6 as written) per shape."""
    rows = lines.where(fx.is_well_formed("value")).select(
        fx.clean_shape(fx.field("value", fx.SHAPE)).alias("shape"),
        F.length(fx.field("value", fx.DESCRIPTION)).cast("bigint").alias("chars"),
    )
    return rows.groupBy("shape").agg(
        _count("reports"),
        F.count_if(F.col("chars") == 0).alias("empty_descriptions"),
        F.avg("chars").alias("avg_chars"),
        F.max("chars").alias("max_chars"),
    )


def description_word_counts(lines: DataFrame) -> DataFrame:
    """Word frequencies over descriptions (field 6 as written).

    Words are maximal runs of Unicode letters, lower-cased.  occurrences
    counts every occurrence; reports counts rows containing the word.  Each
    row contributes one tagged entry per occurrence and one per distinct
    word, so a single aggregation with map-side combining yields both.
    """
    words = lines.where(fx.is_well_formed("value")).select(
        fx.words_of(fx.field("value", fx.DESCRIPTION)).alias("words")
    )

    def tagged(arr, occurrence, report):
        return F.transform(
            arr,
            lambda w: F.struct(
                w.alias("word"), F.lit(occurrence).alias("occ"), F.lit(report).alias("rep")
            ),
        )

    entries = words.select(
        F.inline(F.concat(tagged(F.col("words"), 1, 0), tagged(F.array_distinct("words"), 0, 1)))
    )
    return entries.groupBy("word").agg(
        F.sum("occ").cast("bigint").alias("occurrences"),
        F.sum("rep").cast("bigint").alias("reports"),
    )


def top_locations(reports: DataFrame, k: int = 20) -> DataFrame:
    """The k most reported locations (as written), ties by code point."""
    counts = reports.groupBy("location").agg(_count())
    return top_k(counts, k, "report_count", "location").select("location", "report_count")


def sighted_month_profile(reports: DataFrame) -> DataFrame:
    """Reports per month of the year of sighting (digits 5-6 of sighted_at).

    Only sighted_at values from 10000101 to 99991231 whose month digits are
    01 to 12 are used; the day is not checked.
    """
    s = F.col("sighted_at")
    month = F.substring(s.cast("string"), 5, 2).cast("int")
    return (
        reports.where((s >= 10000101) & (s <= 99991231))
        .select(month.alias("month"))
        .where(F.col("month").between(1, 12))
        .groupBy("month")
        .agg(_count())
    )


def with_lag_days(reports: DataFrame, earliest_year: int = 1900) -> DataFrame:
    """Add ``lag_days`` from sighting to report where both dates are real
    days from ``earliest_year`` on; NULL otherwise or when negative."""
    sighted = fx.calendar_date("sighted_at", earliest_year)
    reported = fx.calendar_date("reported_at", earliest_year)
    lag = F.datediff(reported, sighted).cast("bigint")
    return reports.withColumn("lag_days", F.when(lag >= 0, lag))


def reporting_lag_summary(us_reports: DataFrame) -> DataFrame:
    """Per US state: reports with a lag, average and maximum lag, same-day."""
    lagged = with_lag_days(us_reports).where(F.col("lag_days").isNotNull())
    return lagged.groupBy("state").agg(
        _count("reports"),
        F.avg("lag_days").alias("avg_lag_days"),
        F.max("lag_days").alias("max_lag_days"),
        F.count_if(F.col("lag_days") == 0).alias("same_day"),
    )


def state_year_named(state_year_counts: DataFrame, state_details: DataFrame) -> DataFrame:
    """State-and-year counts with the state's name and census region."""
    joined = state_year_counts.join(
        state_details, state_year_counts["state"] == state_details["code"], "inner"
    )
    return joined.select("state", "state_name", "census_region", "year", "report_count")


def region_year_counts(counted: DataFrame, state_details: DataFrame) -> DataFrame:
    """Reports per census region and year, with the number of states."""
    per_state = counted.groupBy("state", "year").agg(_count())
    joined = per_state.join(state_details, per_state["state"] == state_details["code"], "inner")
    return joined.groupBy("census_region", "year").agg(
        F.sum("report_count").alias("report_count"),
        F.count(F.lit(1)).alias("states"),
    )


def state_year_rollup(counted: DataFrame) -> DataFrame:
    """State-and-year counts plus per-state subtotals and a grand total.

    ``level`` is 'state_year', 'state' or 'all'.
    """
    rolled = counted.rollup("state", "year").agg(_count(), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, F.lit("state_year"))
        .when(F.col("_gid") == 1, F.lit("state"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "state", "year", "report_count")


def state_shape_counts(counted: DataFrame) -> DataFrame:
    """Reports per US state and shape."""
    return counted.groupBy("state", "shape").agg(_count())


def top_shape_per_state(counted: DataFrame) -> DataFrame:
    """The most reported shape(s) per state; tied shapes all appear.

    The window runs over one row per (state, shape), so a state holding a
    third of all reports still gives its task only one row per shape.
    """
    counts = state_shape_counts(counted)
    best = F.max("report_count").over(Window.partitionBy("state"))
    return (
        counts.withColumn("_best", best)
        .where(F.col("report_count") == F.col("_best"))
        .select("state", "shape", "report_count")
    )


def state_year_top_shape(counted: DataFrame) -> DataFrame:
    """For each state and year, the single most reported shape (ties to the
    shape first by code point), its count and the group's total.

    ``min_by`` over (negated count, shape) picks that shape in the same
    aggregation that sums the group, with no join back.
    """
    per_shape = counted.groupBy("state", "year", "shape").agg(_count("shape_count"))
    rank_key = F.struct((-F.col("shape_count")).alias("c"), F.col("shape").alias("s"))
    return per_shape.groupBy("state", "year").agg(
        F.min_by("shape", rank_key).alias("shape"),
        F.max("shape_count").alias("shape_count"),
        F.sum("shape_count").alias("report_count"),
    )


def state_year_change(state_year_counts: DataFrame) -> DataFrame:
    """Year-over-year change per state, four-digit years only.

    previous_count is the state's count for the year one less, 0 when that
    year has none; a window over the state's aggregated years finds it.
    """
    counts = state_year_counts.where(fx.is_four_digit_year("year")).withColumn(
        "_y", F.col("year").cast("int")
    )
    by_year = Window.partitionBy("state").orderBy("_y")
    prior_year = F.lag("_y").over(by_year)
    prior_count = F.lag("report_count").over(by_year)
    previous = F.when(prior_year == F.col("_y") - 1, prior_count).otherwise(F.lit(0)).cast("bigint")
    return counts.select(
        "state", "year", "report_count", previous.alias("previous_count")
    ).withColumn("change", F.col("report_count") - F.col("previous_count"))


def cumulative_state_reports(state_year_counts: DataFrame) -> DataFrame:
    """Running total of each state's reports over its four-digit years."""
    counts = state_year_counts.where(fx.is_four_digit_year("year"))
    upto = (
        Window.partitionBy("state")
        .orderBy(F.col("year").cast("int"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counts.select(
        "state", "year", "report_count", F.sum("report_count").over(upto).alias("running_total")
    )


def state_summary(counted: DataFrame) -> DataFrame:
    """Per state: reports, distinct shapes and first/last nonzero reported_at."""
    nonzero = F.when(F.col("reported_at") != 0, F.col("reported_at"))
    per_shape = counted.groupBy("state", "shape").agg(
        _count(), F.min(nonzero).alias("_first"), F.max(nonzero).alias("_last")
    )
    return per_shape.groupBy("state").agg(
        F.sum("report_count").alias("report_count"),
        F.count(F.lit(1)).alias("distinct_shapes"),
        F.min("_first").alias("first_reported"),
        F.max("_last").alias("last_reported"),
    )


def state_year_matrix(state_year_counts: DataFrame) -> DataFrame:
    """One row per state and one column per year reported, for spreadsheets.

    Cells hold report counts, 0 where a state has none that year.  The year
    columns are the distinct years present, in text order ('none' last).
    The counts are stored first, as finding the years and filling the cells
    both read them.
    """
    checkpoint_root(state_year_counts.sparkSession)
    pivoted = state_year_counts.checkpoint().groupBy("state").pivot("year").agg(F.sum("report_count"))
    return pivoted.fillna(0, [c for c in pivoted.columns if c != "state"])


def duration_seconds_by_shape(lines: DataFrame, accuracy: int = 1000) -> DataFrame:
    """How long sightings last, per shape, from the free-text duration field.

    Output: shape, reports, timed (reports whose duration reads as a number
    and a unit), median_seconds (approximate, rank error at most
    timed / ``accuracy``) and avg_seconds.
    """
    rows = lines.where(fx.is_well_formed("value")).select(
        fx.clean_shape(fx.field("value", fx.SHAPE)).alias("shape"),
        fx.duration_seconds(fx.field("value", fx.DURATION)).alias("seconds"),
    )
    return rows.groupBy("shape").agg(
        _count("reports"),
        F.count("seconds").alias("timed"),
        F.percentile_approx("seconds", 0.5, accuracy).alias("median_seconds"),
        F.avg("seconds").alias("avg_seconds"),
    )


def state_month_seasonality(us_reports: DataFrame) -> DataFrame:
    """Reports per US state and month of sighting, with each month's share
    of the state's dated reports.  Months follow ``sighted_month_profile``:
    digits 5-6 of sighted_at, for values from 10000101 to 99991231 with a
    month 01 to 12.  The share's window runs over at most twelve rows per
    state."""
    s = F.col("sighted_at")
    month = F.substring(s.cast("string"), 5, 2).cast("int")
    counts = (
        us_reports.where((s >= 10000101) & (s <= 99991231))
        .select("state", month.alias("month"))
        .where(F.col("month").between(1, 12))
        .groupBy("state", "month")
        .agg(_count())
    )
    state_total = F.sum("report_count").over(Window.partitionBy("state"))
    return counts.withColumn("share", F.col("report_count") / state_total)
