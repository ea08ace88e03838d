"""Counting, ranking and audit operators of the two report jobs.

Every count is a hash aggregation that Spark splits into a partial
(map-side) and a final step, so a hot key such as a shape held by a third of
all rows is summed inside each task before anything is shuffled.  Top-k
ranking uses ``orderBy(...).limit(k)``, planned as a per-partition top-k
followed by a merge of at most k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import fields as fx
from sightline.operators.cleaning import parse_reports, with_report_year, with_state


def count_by_shape(reports: DataFrame) -> DataFrame:
    """Reports per shape, 'none' and '' included: shape, report_count."""
    return reports.groupBy("shape").agg(F.count(F.lit(1)).alias("report_count"))


def count_by_state_year(keyed: DataFrame) -> DataFrame:
    """Reports per (state, year); rows missing either key are not counted."""
    return (
        keyed.where(F.col("state").isNotNull() & F.col("year").isNotNull())
        .groupBy("state", "year")
        .agg(F.count(F.lit(1)).alias("report_count"))
    )


def top_k(counts: DataFrame, k: int, count_col: str, key_col: str) -> DataFrame:
    """The k rows with the highest counts, compared as numbers.

    Ties go to the key that sorts first by code point, so the result never
    holds more than k rows and is the same on every run.
    """
    if k <= 0:
        raise ValueError("k must be a positive integer")
    return counts.orderBy(F.col(count_col).desc(), F.col(key_col).asc()).limit(k)


def top_k_by_count(shape_counts: DataFrame, k: int = 10) -> DataFrame:
    """The k most reported shapes, count first: report_count, shape."""
    return top_k(shape_counts, k, "report_count", "shape").select("report_count", "shape")


def top_shapes(lines: DataFrame, k: int = 10) -> DataFrame:
    """Raw lines to the k most reported shapes; malformed lines are skipped."""
    return top_k_by_count(count_by_shape(parse_reports(lines.select("value"))), k)


def audit_record_counts(lines: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Records surviving each stage of the two jobs, in one row.

    total_lines (every row), parsed (well-formed), keyed (parsed with a year
    and a state, US or not), in_us (keyed and a US state) and
    distinct_shapes (among parsed rows).  total_lines >= parsed >= keyed >=
    in_us always holds.  The US codes are joined as a broadcast lookup.
    """
    v = F.col("value")
    wf = fx.is_well_formed(v)
    rows = lines.select(
        wf.alias("parsed"),
        F.when(wf, fx.clean_shape(fx.field("value", fx.SHAPE))).alias("shape"),
        F.when(wf, fx.year_of(fx.coerce_date(fx.field("value", fx.REPORTED_AT)))).alias("year"),
        F.when(wf, fx.state_of(fx.default_text(fx.field("value", fx.LOCATION)))).alias("state"),
    )
    flagged = rows.join(state_codes, rows["state"] == state_codes["code"], "left")
    keyed = F.col("year").isNotNull() & F.col("state").isNotNull()
    return flagged.agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("parsed")).alias("parsed"),
        F.count_if(keyed).alias("keyed"),
        F.count_if(keyed & F.col("code").isNotNull()).alias("in_us"),
        F.count_distinct(F.col("shape")).alias("distinct_shapes"),
    )


def state_year_report(lines: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Raw lines to reports per US state and year reported.

    Counts well-formed lines with a year (from reported_at) and a state part
    that is one of the given codes; everything else is dropped.
    """
    keyed = (
        parse_reports(lines.select("value"))
        .transform(with_report_year)
        .transform(with_state)
        .where(F.col("year").isNotNull() & F.col("state").isNotNull())
    )
    counts = count_by_state_year(keyed)
    return counts.join(state_codes, counts["state"] == state_codes["code"], "left_semi")


def merge_spellings(shape_counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Shape counts with each shape that is a ``spelling`` in ``vocabulary``
    counted under its ``canonical`` shape.

    Shapes are counted before they are looked up, so the join sees one row
    per shape.  A canonical shape is not looked up again.
    """
    named = shape_counts.join(vocabulary, F.col("shape") == F.col("spelling"), "left")
    return named.groupBy(F.coalesce("canonical", "shape").alias("shape")).agg(
        F.sum("report_count").alias("report_count")
    )
