"""Data-quality operators: re-delivered copies, resubmitted texts, rejects
per file and per-file summaries.

A file position is (source_file, line_offset).  Rows sharing a position are
copies of one line (re-delivered chunks); equal texts at different
positions are resubmitted reports and stay separate.  Every step is an
aggregation with map-side combining, keyed so that a hot file or a hot text
is spread over many tasks before its final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import fields as fx
from sightline.operators.cleaning import (
    BAD_FIELD_COUNT,
    NO_STATE,
    NULL_LINE,
    SHORT_DATE,
)
from sightline.operators.counting import top_k_by_count
from sightline.session import checkpoint_root

POSITION = ["source_file", "line_offset"]


def dedupe_report_lines(lines: DataFrame) -> DataFrame:
    """One row per file position, with the number of copies seen.

    Copies are equal rows, so grouping by all columns merges them in a hash
    aggregate, without sorts, and inside each task before the shuffle.
    Null values are kept; copies sum to the input row count.
    """
    return lines.groupBy(*POSITION, "received_at", "value").agg(F.count(F.lit(1)).alias("copies"))


def distinct_positions(lines: DataFrame) -> DataFrame:
    """The input with each file position kept once (copies merged)."""
    return dedupe_report_lines(lines).drop("copies")


def top_shapes_distinct_lines(lines: DataFrame, k: int = 10) -> DataFrame:
    """Top k shapes counting each file position once.

    Only the position and the shape are shuffled to merge copies, not the
    whole line.
    """
    shapes = (
        lines.where(fx.is_well_formed("value"))
        .select(*POSITION, fx.clean_shape(fx.field("value", fx.SHAPE)).alias("shape"))
        .distinct()
    )
    counts = shapes.groupBy("shape").agg(F.count(F.lit(1)).alias("report_count"))
    return top_k_by_count(counts, k)


def _repeated_text_rows(lines: DataFrame) -> DataFrame:
    """Well-formed rows (value, position, received_at) whose text may sit at
    two or more positions.

    Candidates are found on a SHA-256 digest of each text, so no text is
    shuffled to find them; callers then group the few candidate rows by
    their exact text, so the result does not rest on the digest.  The
    candidates are stored before the join: adaptive execution splits a hot
    text only if neither side of its join is an aggregate on the key.
    """
    checkpoint_root(lines.sparkSession)
    rows = lines.where(fx.is_well_formed("value")).select(
        "value", *POSITION, "received_at", F.sha2("value", 256).alias("_digest")
    )
    candidates = (
        rows.select("_digest", *POSITION).distinct()
        .groupBy("_digest").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("_digest")
        .checkpoint()
    )
    return rows.join(candidates, "_digest", "left_semi").drop("_digest")


def resubmitted_reports(lines: DataFrame) -> DataFrame:
    """Well-formed texts found at two or more file positions.

    Output: value, positions, files (distinct source files) and
    first_received.  Candidates are found first on a SHA-256 digest of
    each text, so no text is shuffled to find them; only the lines whose
    digest is held by two or more positions (a few percent) are then
    grouped by their exact text.  Each grouping merges copies first and
    counts per (text, file) before the per-text total, so a text repeated
    across a third of all positions is still counted by many tasks.
    """
    per_position = _repeated_text_rows(lines).groupBy("value", *POSITION).agg(
        F.min("received_at").alias("first")
    )
    per_file = per_position.groupBy("value", "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("first").alias("first")
    )
    return (
        per_file.groupBy("value")
        .agg(
            F.sum("n").alias("positions"),
            F.count(F.lit(1)).alias("files"),
            F.min("first").alias("first_received"),
        )
        .where(F.col("positions") >= 2)
    )


def state_year_reject_reason(value: str = "value") -> F.Column:
    """The state-and-year job's reject reason for a line, NULL if kept."""
    v = F.col(value)
    year = fx.year_of(fx.coerce_date(fx.field(v, fx.REPORTED_AT)))
    state = fx.state_of(fx.default_text(fx.field(v, fx.LOCATION)))
    return (
        F.when(v.isNull(), F.lit(NULL_LINE))
        .when(~fx.is_well_formed(v), F.lit(BAD_FIELD_COUNT))
        .when(year.isNull(), F.lit(SHORT_DATE))
        .when(state.isNull(), F.lit(NO_STATE))
    )


def reject_reasons_by_file(lines: DataFrame) -> DataFrame:
    """Lines per (source_file, reject reason) of the state-and-year job."""
    return (
        lines.select("source_file", state_year_reject_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("source_file", "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def file_quality_report(lines: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Per landed file: lines, distinct positions, NULL lines, malformed,
    parsed and counted rows (as the state-and-year job counts them), and the
    earliest received_at.

    Rows are first summed per position (copies collapse map-side), then per
    file; the US lookup is a broadcast join on the small code list.
    """
    v = F.col("value")
    wf = fx.is_well_formed(v)
    rows = lines.select(
        *POSITION,
        "received_at",
        v.isNull().alias("is_null"),
        wf.alias("parsed"),
        F.when(wf, fx.year_of(fx.coerce_date(fx.field("value", fx.REPORTED_AT)))).alias("year"),
        F.when(wf, fx.state_of(fx.default_text(fx.field("value", fx.LOCATION)))).alias("state"),
    )
    flagged = rows.join(state_codes, rows["state"] == state_codes["code"], "left")
    counted = F.col("year").isNotNull() & F.col("code").isNotNull()
    per_position = flagged.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_null")).alias("null_lines"),
        F.count_if(~F.col("is_null") & ~F.col("parsed")).alias("malformed"),
        F.count_if(F.col("parsed")).alias("parsed"),
        F.count_if(counted).alias("counted"),
        F.min("received_at").alias("received_at"),
    )
    return per_position.groupBy("source_file").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("positions"),
        F.sum("null_lines").alias("null_lines"),
        F.sum("malformed").alias("malformed"),
        F.sum("parsed").alias("parsed"),
        F.sum("counted").alias("counted"),
        F.min("received_at").alias("received_at"),
    )


# Landing paths carry the date the file was due: .../YYYY/MM/DD/<file>.
PATH_DATE_PATTERN = r"(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2})/[^/]*$"


def late_landed_files(lines: DataFrame, min_days_late: int = 1) -> DataFrame:
    """Landed files whose arrival day (UTC) is at least ``min_days_late``
    days after the date in their path: source_file, path_date, received_at
    (earliest), days_late and lines.  Files without a date in their path,
    such as bulk archives, are left out.  One partial-then-final aggregation
    per file; the hot bulk file is summed inside each task first."""
    per_file = lines.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("lines")
    )
    path_date = F.try_to_date(
        F.regexp_extract("source_file", PATH_DATE_PATTERN, 1), "yyyy/MM/dd"
    )
    dated = per_file.select(
        "source_file", path_date.alias("path_date"), "received_at", "lines"
    ).where(F.col("path_date").isNotNull())
    late = F.datediff(fx.utc_day("received_at"), F.col("path_date")).cast("bigint")
    return (
        dated.withColumn("days_late", late)
        .where(F.col("days_late") >= min_days_late)
        .select("source_file", "path_date", "received_at", "days_late", "lines")
    )


def resubmission_delay(lines: DataFrame) -> DataFrame:
    """For every position of a well-formed text found at two or more
    positions: source_file, line_offset, received_at, first_received (the
    text's earliest arrival) and days_after_first (whole UTC days between
    the two arrival days).

    Candidate texts are found by digest, as in ``resubmitted_reports``; the
    first arrival is then taken per exact text and joined back to the
    positions of that text.
    """
    positions = (
        _repeated_text_rows(lines)
        .groupBy("value", *POSITION)
        .agg(F.min("received_at").alias("received_at"))
    )
    first = positions.groupBy("value").agg(
        F.min("received_at").alias("first_received"), F.count(F.lit(1)).alias("_positions")
    ).where(F.col("_positions") >= 2).checkpoint()
    joined = positions.join(first, "value")
    days = F.datediff(fx.utc_day("received_at"), fx.utc_day("first_received")).cast("bigint")
    return joined.select(
        *POSITION, "received_at", "first_received", days.alias("days_after_first")
    )


def recut_files(lines: DataFrame) -> DataFrame:
    """Per file with well-formed lines: first_received, texts (distinct report
    texts, without a carriage return at the end), known_texts (those that an
    earlier file also holds) and known_share.

    A text belongs to the file that arrived first, found as a minimum per
    text digest; nothing is ordered and no text is shuffled.
    """
    checkpoint_root(lines.sparkSession)
    arrived = lines.groupBy("source_file").agg(F.min("received_at").alias("first_received")).checkpoint()
    text = F.unhex(F.sha2(F.regexp_replace("value", r"\r\z", ""), 256))
    held = (
        lines.where(fx.is_well_formed("value")).select("source_file", text.alias("text")).distinct()
        .join(arrived, "source_file")
    )
    owners = held.groupBy("text").agg(F.min(F.struct("first_received", "source_file")).alias("owner"))
    new = owners.groupBy(F.col("owner.source_file").alias("source_file")).agg(F.count(F.lit(1)).alias("new"))
    texts = held.groupBy("source_file", "first_received").agg(F.count(F.lit(1)).alias("texts"))
    known = F.col("texts") - F.coalesce("new", F.lit(0))
    return texts.join(new, "source_file", "left").select(
        "source_file", "first_received", "texts", known.alias("known_texts"), (known / F.col("texts")).alias("known_share")
    )
