"""Operators over text lines that earlier count runs saved.

Three folder layouts exist, told apart by the end of the folder path:

* ``/shapecount/intermediate/output``: ``shape<TAB>count``, in shape order;
* ``/shapecount/final/output``: ``count<TAB>shape``, count descending;
* ``/yearstatecount/output``: ``STATE YEAR<TAB>count``.

A count is an optional sign and ASCII digits that fit in 64 bits.  A line is
split at every tab and must give exactly two fields; a trailing carriage
return makes the count invalid.  Invalid lines are skipped, never failing a
job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.functions import fields as fx
from sightline.sources.text import read_report_lines

INTERMEDIATE_SUFFIX = "/shapecount/intermediate/output"
FINAL_SUFFIX = "/shapecount/final/output"
STATE_YEAR_SUFFIX = "/yearstatecount/output"

# Most lines a final (top ten) folder may hold over all its part files.
FINAL_MAX_LINES = 10

LAYOUT_PROBLEM = "layout"
TOO_MANY_LINES = "too_many_lines"

LINE_KEY = ["output_dir", "part_file", "line_no"]


def parse_count(text) -> F.Column:
    """BIGINT for a wholly signed ASCII integer within 64 bits, else NULL."""
    t = fx.as_column(text)
    return F.when(t.rlike(fx.SIGNED_INTEGER_PATTERN), t.try_cast("bigint"))


def _two_fields(value: str = "value"):
    parts = F.split(F.col(value), "\t", -1)
    return parts, F.size(parts) == 2


def _state_year_key(text) -> tuple[F.Column, F.Column, F.Column]:
    """(valid, state, year) of a 'STATE YEAR' key holding exactly one space."""
    t = fx.as_column(text)
    one_space = (F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit(""))) == 1)
    state = F.substring_index(t, " ", 1)
    year = F.substring_index(t, " ", -1)
    valid = one_space & (F.length(state) > 0) & (F.length(year) > 0)
    return valid, state, year


def shape_count_lines(lines: DataFrame) -> DataFrame:
    """Valid ``shape<TAB>count`` lines of any DataFrame with a ``value``
    column, as (other columns..., shape, report_count); others are skipped."""
    parts, two = _two_fields()
    count = parse_count(F.get(parts, 1))
    keep = [c for c in lines.columns if c != "value"]
    return (
        lines.select(*keep, two.alias("_two"), F.get(parts, 0).alias("shape"),
                     count.alias("report_count"))
        .where(F.col("_two") & F.col("report_count").isNotNull())
        .drop("_two")
    )


def read_shape_count_files(spark: SparkSession, folder: str) -> DataFrame:
    """Saved ``shape<TAB>count`` text files under ``folder`` as shape counts:
    source_file (path within the folder), shape, report_count.  Lines that
    are not two tab-separated fields with a signed 64-bit count are
    skipped, never failing the read."""
    return shape_count_lines(read_report_lines(spark, folder))


def saved_shape_counts(saved: DataFrame) -> DataFrame:
    """Valid lines of intermediate shape-count folders as rows:
    output_dir, part_file, line_no, shape, report_count.  The same shape on
    two lines stays two rows."""
    intermediate = saved.where(F.col("output_dir").endswith(INTERMEDIATE_SUFFIX))
    return shape_count_lines(intermediate.select(*LINE_KEY, "value"))


def saved_state_year_counts(saved: DataFrame) -> DataFrame:
    """Valid lines of state-and-year folders: output_dir, state, year,
    report_count."""
    parts, two = _two_fields()
    valid_key, state, year = _state_year_key(F.get(parts, 0))
    count = parse_count(F.get(parts, 1))
    return (
        saved.where(F.col("output_dir").endswith(STATE_YEAR_SUFFIX))
        .select(
            "output_dir", (two & valid_key).alias("_ok"), state.alias("state"),
            year.alias("year"), count.alias("report_count"),
        )
        .where(F.col("_ok") & F.col("report_count").isNotNull())
        .drop("_ok")
    )


def merge_saved_shape_counts(saved: DataFrame) -> DataFrame:
    """One total per shape over all intermediate folders, and the number of
    runs (folders) that saved it."""
    counts = saved_shape_counts(saved)
    per_run = counts.groupBy("shape", "output_dir").agg(F.sum("report_count").alias("n"))
    return per_run.groupBy("shape").agg(
        F.sum("n").alias("report_count"), F.count(F.lit(1)).alias("runs")
    )


def merge_saved_state_year_counts(saved: DataFrame) -> DataFrame:
    """One total per (state, year) as written, over all state-and-year
    folders, with the number of runs that saved it."""
    counts = saved_state_year_counts(saved)
    per_run = counts.groupBy("state", "year", "output_dir").agg(F.sum("report_count").alias("n"))
    return per_run.groupBy("state", "year").agg(
        F.sum("n").alias("report_count"), F.count(F.lit(1)).alias("runs")
    )


def rank_saved_shape_counts(saved: DataFrame, k: int = 10) -> DataFrame:
    """Per intermediate folder, its k shapes with the highest totals.

    Lines naming the same shape in one folder add up; ties at the cut go to
    the shape first by code point.  The ranking window runs over one row per
    (folder, shape), and Spark applies the ``<= k`` limit on the map side
    before the shuffle.
    """
    totals = (
        saved_shape_counts(saved)
        .groupBy("output_dir", "shape")
        .agg(F.sum("report_count").alias("report_count"))
    )
    order = Window.partitionBy("output_dir").orderBy(F.col("report_count").desc(), F.col("shape"))
    return (
        totals.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= k)
        .select("output_dir", "report_count", "shape")
    )


def saved_output_problems(saved: DataFrame) -> DataFrame:
    """Saved lines that do not fit their folder's layout (problem 'layout')
    and final folders with more than ten valid lines over all part files
    (problem 'too_many_lines', one row per folder with NULL part, line and
    value)."""
    parts, two = _two_fields()
    first, second = F.get(parts, 0), F.get(parts, 1)
    d = F.col("output_dir")
    spaces = F.length(first) - F.length(F.replace(first, F.lit(" "), F.lit("")))
    valid = (
        F.when(d.endswith(INTERMEDIATE_SUFFIX), two & parse_count(second).isNotNull())
        .when(d.endswith(FINAL_SUFFIX), two & parse_count(first).isNotNull())
        .when(d.endswith(STATE_YEAR_SUFFIX), two & (spaces == 1) & parse_count(second).isNotNull())
        .otherwise(F.lit(True))
    )
    checked = saved.select(*LINE_KEY, "value", F.coalesce(valid, F.lit(False)).alias("_valid"))
    bad_lines = checked.where(~F.col("_valid")).select(
        *LINE_KEY, "value", F.lit(LAYOUT_PROBLEM).alias("problem")
    )
    crowded = (
        checked.where(d.endswith(FINAL_SUFFIX) & F.col("_valid"))
        .groupBy("output_dir")
        .agg(F.count(F.lit(1)).alias("_lines"))
        .where(F.col("_lines") > FINAL_MAX_LINES)
        .select(
            "output_dir",
            F.lit(None).cast("string").alias("part_file"),
            F.lit(None).cast("bigint").alias("line_no"),
            F.lit(None).cast("string").alias("value"),
            F.lit(TOO_MANY_LINES).alias("problem"),
        )
    )
    return bad_lines.unionByName(crowded)


def saved_run_changes(saved: DataFrame) -> DataFrame:
    """Items whose saved count differs from the run before, of the same kind.

    Output: output_dir, previous_dir, item (a shape, or a state and year),
    report_count and previous_count (NULL where a run lacks the item) and
    change.  Runs follow each other by written_at, then by folder name.  The
    window that orders them runs over one row per run folder.
    """
    d = F.col("output_dir")
    kind = F.when(d.endswith(INTERMEDIATE_SUFFIX), "shapes").when(d.endswith(STATE_YEAR_SUFFIX), "state_years")
    lines = saved.select("output_dir", "written_at", "value", kind.alias("kind")).where("kind is not null")
    in_order = Window.partitionBy("kind").orderBy("written_at", "output_dir")
    runs = (
        lines.groupBy("kind", "output_dir").agg(F.min("written_at").alias("written_at"))
        .select("output_dir", F.lag("output_dir").over(in_order).alias("previous_dir"))
        .where("previous_dir is not null")
    )
    counts = (
        shape_count_lines(lines.select("output_dir", "value")).withColumnRenamed("shape", "item")
        .groupBy("output_dir", "item").agg(F.sum("report_count").alias("report_count"))
    )
    # Each count meets the run that saved it and the run after, which compares with it.
    own = counts.join(runs, "output_dir").withColumn("previous_count", F.lit(None).cast("bigint"))
    before = counts.select(
        F.col("output_dir").alias("previous_dir"), "item", F.col("report_count").alias("previous_count")
    ).join(runs, "previous_dir").withColumn("report_count", F.lit(None).cast("bigint"))
    now, then = F.max("report_count"), F.max("previous_count")
    return (
        own.unionByName(before).groupBy("output_dir", "previous_dir", "item")
        .agg(now.alias("report_count"), then.alias("previous_count"))
        .where(~F.col("report_count").eqNullSafe(F.col("previous_count")))
        .withColumn("change", F.coalesce("report_count", F.lit(0)) - F.coalesce("previous_count", F.lit(0)))
    )


def saved_top_ten_errors(saved: DataFrame, k: int = FINAL_MAX_LINES) -> DataFrame:
    """Shapes whose place in a run's saved top ten does not fit the counts that the run saved.

    Returns run (the folder without its layout's ending), shape, saved_count, top_count (null
    where a folder lacks the shape) and the first fault that applies: ``count`` (the two
    differ), ``surplus`` (k or more shapes have higher counts) or ``missing`` (fewer than k
    others have as high a count, but the shape is not in the top ten).  Shapes tied at the cut
    can stand in for each other.
    """
    parts, two = _two_fields()
    final = saved.where(F.col("output_dir").endswith(FINAL_SUFFIX)).select(
        "output_dir", F.when(two, parse_count(F.get(parts, 0))).alias("n"), F.get(parts, 1).alias("shape")
    ).where("n is not null")

    def per_run(lines: DataFrame, suffix: str, count: str, total: str) -> DataFrame:
        run = F.expr(f"left(output_dir, length(output_dir) - {len(suffix)})")
        return lines.groupBy(run.alias("run"), "shape").agg(F.sum(count).alias(total))

    both = per_run(saved_shape_counts(saved), INTERMEDIATE_SUFFIX, "report_count", "saved_count").join(
        per_run(final, FINAL_SUFFIX, "n", "top_count"), ["run", "shape"], "full"
    )
    # The k + 1 highest counts of a run decide: only they and the top ten can be at fault.
    by_count = Window.partitionBy("run").orderBy(F.col("saved_count").desc_nulls_last(), "shape")
    highest = both.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= k + 1)
    cut = highest.groupBy("run").agg(
        F.max(F.when(F.col("place") == k, F.col("saved_count"))).alias("last_in"),
        F.max(F.when(F.col("place") == k + 1, F.col("saved_count"))).alias("first_out"),
    )
    suspects = both.where("top_count is not null").unionByName(highest.where("top_count is null").drop("place"))
    listed = F.col("top_count").isNotNull()
    fault = (
        F.when(listed & ~F.col("saved_count").eqNullSafe(F.col("top_count")), "count")
        .when(listed & (F.col("last_in") > F.col("saved_count")), "surplus")
        .when(~listed & (F.col("first_out").isNull() | (F.col("first_out") < F.col("saved_count"))), "missing")
    )
    return suspects.join(cut, "run").select("run", "shape", "saved_count", "top_count", fault.alias("fault")).where("fault is not null")
