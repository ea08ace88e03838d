"""Row-level operators that turn raw report lines into typed reports.

Each operator takes and returns a DataFrame and passes through any other
columns (such as ``source_file`` and ``line_offset``), so they compose with
``DataFrame.transform``.  None of them shuffles: they are projections and
filters that Spark fuses into the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import fields as fx

REPORT_COLUMNS = ["sighted_at", "reported_at", "location", "shape", "duration", "description"]

# Reasons a line is skipped, in the order they are tested.
NULL_LINE = "null_line"
BAD_FIELD_COUNT = "field_count"
SHORT_DATE = "short_date"
NO_STATE = "no_state"

# The two jobs and the checks each applies before counting a line.
SHAPE_JOB = "shape"
STATE_YEAR_JOB = "state_year"


def _other_columns(df: DataFrame, *exclude: str) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def filter_well_formed(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Keep lines that are non-null and have exactly six tab-separated fields.

    Quotes mean nothing, so a tab inside a description gives seven fields and
    the line is dropped; five bare tabs make a valid (all-empty) line.
    """
    return lines.where(fx.is_well_formed(value_col))


def _well_formed_raw(lines: DataFrame, value_col: str) -> DataFrame:
    """Well-formed lines, the line renamed ``raw``."""
    return filter_well_formed(lines, value_col).withColumnRenamed(value_col, "raw")


def parse_reports(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Well-formed lines as typed reports; other lines are dropped.

    Adds sighted_at and reported_at (BIGINT, 0 when not a signed ASCII
    integer), location, duration and description ('none' when empty), shape
    ('none' when empty, else stripped of U+0000-U+0020) and raw, the line as
    read.  No output column is NULL.
    """
    kept = _well_formed_raw(lines, value_col)
    keep = _other_columns(kept, "raw")
    f = F.col("raw")
    return kept.select(
        *keep,
        fx.coerce_date(fx.field(f, fx.SIGHTED_AT)).alias("sighted_at"),
        fx.coerce_date(fx.field(f, fx.REPORTED_AT)).alias("reported_at"),
        fx.default_text(fx.field(f, fx.LOCATION)).alias("location"),
        fx.clean_shape(fx.field(f, fx.SHAPE)).alias("shape"),
        fx.default_text(fx.field(f, fx.DURATION)).alias("duration"),
        fx.default_text(fx.field(f, fx.DESCRIPTION)).alias("description"),
        "raw",
    )


def coerce_dates(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Well-formed lines with both date fields as BIGINT (0 for bad values)."""
    kept = _well_formed_raw(lines, value_col)
    keep = _other_columns(kept, "raw")
    f = F.col("raw")
    return kept.select(
        *keep,
        fx.coerce_date(fx.field(f, fx.SIGHTED_AT)).alias("sighted_at"),
        fx.coerce_date(fx.field(f, fx.REPORTED_AT)).alias("reported_at"),
    )


def clean_text_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Well-formed lines with the four text fields defaulted and the shape
    stripped; location, duration and description are never trimmed."""
    kept = _well_formed_raw(lines, value_col)
    keep = _other_columns(kept, "raw")
    f = F.col("raw")
    return kept.select(
        *keep,
        fx.default_text(fx.field(f, fx.LOCATION)).alias("location"),
        fx.clean_shape(fx.field(f, fx.SHAPE)).alias("shape"),
        fx.default_text(fx.field(f, fx.DURATION)).alias("duration"),
        fx.default_text(fx.field(f, fx.DESCRIPTION)).alias("description"),
    )


def quarantine_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that cannot be parsed, for a quarantine table: the other input
    columns, raw (the line, may be NULL) and reason ('null_line' or
    'field_count')."""
    keep = _other_columns(lines, value_col)
    v = F.col(value_col)
    reason = F.when(v.isNull(), F.lit(NULL_LINE)).otherwise(F.lit(BAD_FIELD_COUNT))
    return lines.where(~F.coalesce(fx.is_well_formed(v), F.lit(False))).select(
        *keep, v.alias("raw"), reason.alias("reason")
    )


def restore_report_lines(reports: DataFrame) -> DataFrame:
    """The original lines of parsed reports, byte for byte, as ``value``.

    The stored line is returned rather than rebuilt from the parsed fields,
    so replaced values such as a date 'R' or an empty shape survive.
    """
    return reports.drop(*REPORT_COLUMNS).withColumnRenamed("raw", "value")


def with_report_year(reports: DataFrame) -> DataFrame:
    """Add ``year``, taken from reported_at (never from sighted_at).

    'none' for a date of 0, else the first four characters of the number in
    decimal; NULL when it has fewer, a row the state-and-year job skips.
    """
    return reports.withColumn("year", fx.year_of("reported_at"))


def with_sight_year(reports: DataFrame) -> DataFrame:
    """Add ``sight_year``, the same rule applied to sighted_at."""
    return reports.withColumn("sight_year", fx.year_of("sighted_at"))


def with_state(reports: DataFrame) -> DataFrame:
    """Add ``state``, the second comma-separated part of the location.

    So ' Perth, WA, Australia' gives 'WA'.  NULL when no comma is followed by
    a non-comma character, a row the state-and-year job skips.
    """
    return reports.withColumn("state", fx.state_of("location"))


def filter_us_states(df: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Keep rows whose ``state`` is one of the given codes, case-sensitively.

    ``state_codes`` has one column ``code`` (see ``us_state_codes``); it is a
    semi-join, so no row is doubled and no column is added.
    """
    return df.join(state_codes, df["state"] == state_codes["code"], "left_semi")


def reject_invalid_records(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The lines each job skips, with the first reason that applies.

    The shape job skips NULL lines and lines without six fields.  The
    state-and-year job also skips lines whose year has fewer than four
    characters and lines whose location has no state part.  A non-US state
    is filtered later, not rejected.  Output: job, the other input columns,
    raw, reason and field_count.  Both jobs are read from one scan.
    """
    keep = _other_columns(lines, value_col)
    v = F.col(value_col)
    count = fx.field_count(v)
    year = fx.year_of(fx.coerce_date(fx.field(v, fx.REPORTED_AT)))
    state = fx.state_of(fx.default_text(fx.field(v, fx.LOCATION)))
    line_reason = F.when(v.isNull(), F.lit(NULL_LINE)).when(count != fx.FIELD_COUNT, F.lit(BAD_FIELD_COUNT))
    state_year_reason = (
        F.when(v.isNull(), F.lit(NULL_LINE))
        .when(count != fx.FIELD_COUNT, F.lit(BAD_FIELD_COUNT))
        .when(year.isNull(), F.lit(SHORT_DATE))
        .when(state.isNull(), F.lit(NO_STATE))
    )
    per_job = F.array(
        F.struct(F.lit(SHAPE_JOB).alias("job"), line_reason.alias("reason")),
        F.struct(F.lit(STATE_YEAR_JOB).alias("job"), state_year_reason.alias("reason")),
    )
    return (
        lines.select(*keep, v.alias("raw"), F.when(v.isNotNull(), count).alias("field_count"),
                     F.inline(per_job))
        .where(F.col("reason").isNotNull())
        .select("job", *keep, "raw", "reason", "field_count")
    )


def state_year_rows(lines: DataFrame, state_codes: DataFrame | None = None,
                    value_col: str = "value") -> DataFrame:
    """Parsed reports with ``year`` and ``state``, keeping only rows having both.

    With ``state_codes``, also keep only US states: these are the rows the
    state-and-year job counts.
    """
    keyed = (
        parse_reports(lines, value_col)
        .transform(with_report_year)
        .transform(with_state)
        .where(F.col("year").isNotNull() & F.col("state").isNotNull())
    )
    if state_codes is not None:
        keyed = filter_us_states(keyed, state_codes)
    return keyed
