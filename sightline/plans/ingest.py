"""Ingest raw report lines into a typed reports table with a quarantine.

A store is a folder holding:

* ``reports/``: one row per well-formed file position, partitioned by the
  UTC month the file landed (``received_month``, its first day);
* ``quarantine/``: one row per malformed position, with the reason;
* ``runs/``: per batch, the lines read, new reports and new quarantined
  lines;
* ``files/``: the files taken, each with its received_at, written after
  each batch.

Merging is insert-if-absent on (source_file, line_offset).  Copies of a
line are equal rows and land in the same month, so a batch is checked only
against the month partitions it touches, reading just the two key columns.
Rerunning a batch, or resuming after a stop at any point, therefore neither
loses nor doubles a line.  As the store remembers files and not a point in
time, a file that becomes visible late is taken whatever its received_at.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sightline.functions import fields as fx
from sightline.operators import cleaning
from sightline.operators.components import stored_small
from sightline.session import checkpoint_root, fresh_work_dir
from sightline.sources.tables import load_report_lines
from sightline.sources.text import landed_text_files, read_positioned_lines

POSITION = ["source_file", "line_offset"]
REPORT_COLUMNS = [
    "source_file", "line_offset", "received_at", "sighted_at", "reported_at",
    "location", "shape", "duration", "description", "raw",
]
REPORTS_SCHEMA = (
    "source_file string, line_offset bigint, received_at timestamp, sighted_at bigint, "
    "reported_at bigint, location string, shape string, duration string, description string, "
    "raw string, received_month date"
)
QUARANTINE_SCHEMA = (
    "source_file string, line_offset bigint, received_at timestamp, raw string, reason string, "
    "received_month date"
)
# received_at is kept as microseconds since the epoch (UTC), so a store can be
# resumed from a session in any time zone.
FILES_SCHEMA = "source_file string, received_us bigint, batch bigint"
RUNS_SCHEMA = "batch bigint, lines_read bigint, new_reports bigint, new_quarantined bigint"


def batch_positions(lines: DataFrame, placed: bool = False) -> DataFrame:
    """The batch's lines without copies and with ``received_month``, ready to be written.

    Range-partitioning by (month, position) gives each task a run of keys: a few files per
    month rather than one per task and month, and a busy month is split across tasks.  Copies
    meet in one task, so lines are shuffled once, and before parsing, which doubles their size.
    Lines that are ``placed`` have no copies and lie together by file, and stay where they are.
    """
    dated = lines.select(*POSITION, "received_at", "value").withColumn(
        "received_month", F.trunc(fx.utc_day("received_at"), "month")
    )
    return dated if placed else dated.repartitionByRange("received_month", *POSITION).distinct()


class ReportStore:
    """A reports table, its quarantine and the files taken, in one folder."""

    TABLES = {
        "reports": REPORTS_SCHEMA,
        "quarantine": QUARANTINE_SCHEMA,
        "files": FILES_SCHEMA,
        "runs": RUNS_SCHEMA,
    }

    def __init__(self, spark: SparkSession, root: str):
        """Open the store at ``root``, creating empty tables where missing."""
        self.spark = spark
        self.root = root.rstrip("/")
        for name, schema in self.TABLES.items():
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def reports(self) -> DataFrame:
        return self._read("reports", REPORTS_SCHEMA).select(*REPORT_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._read("quarantine", QUARANTINE_SCHEMA).drop("received_month")

    def runs(self) -> DataFrame:
        """One row per batch.  A batch that was merged again, say after a stop, has several
        rows in the table; each tells what was new at its time."""
        return self._read("runs", RUNS_SCHEMA).groupBy("batch").agg(
            F.max("lines_read").alias("lines_read"), F.sum("new_reports").alias("new_reports"),
            F.sum("new_quarantined").alias("new_quarantined"),
        )

    def files(self) -> DataFrame:
        """The files taken: source_file, received_us and the batch."""
        return self._read("files", FILES_SCHEMA)

    def next_batch(self) -> int:
        """The number after the last batch merged."""
        return (self.runs().agg(F.max("batch")).first()[0] or 0) + 1

    def merge(self, lines: DataFrame, batch: int, placed: bool = False) -> dict:
        """Insert the batch's new positions into reports or quarantine.

        ``placed`` tells that the lines have no copies and that those of a file lie
        together, so that they need not be shuffled.
        Copies inside the batch are merged first; positions already stored
        are skipped.  Existing rows are read only from the month partitions
        between the batch's first and last received_at.  Returns the
        batch's counts, which are also appended to ``runs/``.
        """
        stats = lines.agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.trunc(fx.utc_day("received_at"), "month")).alias("first_month"),
            F.max(F.trunc(fx.utc_day("received_at"), "month")).alias("last_month"),
        ).first()
        counts = {"batch": batch, "lines_read": stats["n"], "new_reports": 0, "new_quarantined": 0}
        if stats["n"]:
            months = (stats["first_month"], stats["last_month"])
            positions = batch_positions(lines, placed).persist()
            parsed = cleaning.parse_reports(positions).select(*REPORT_COLUMNS, "received_month")
            malformed = cleaning.quarantine_lines(positions).select(
                *POSITION, "received_at", "raw", "reason", "received_month"
            )
            keys = positions.select(*POSITION)
            counts["new_reports"] = self._append_new(parsed, keys, "reports", REPORTS_SCHEMA, months)
            counts["new_quarantined"] = self._append_new(malformed, keys, "quarantine", QUARANTINE_SCHEMA, months)
            positions.unpersist()
        self.spark.createDataFrame([counts], RUNS_SCHEMA).write.mode("append").parquet(self._path("runs"))
        return counts

    def _append_new(self, rows: DataFrame, keys: DataFrame, name: str, schema: str, months: tuple) -> int:
        """Append the rows whose position the table lacks; return how many.

        The stored positions among the batch's ``keys`` are found first.  They are usually few,
        so that the rows themselves stay where they are.
        """
        existing = self._read(name, schema).where(F.col("received_month").between(*months)).select(*POSITION)
        known = stored_small(existing.join(keys, POSITION, "left_semi"))
        observed = Observation(f"{name}_appended")
        (rows.join(known, POSITION, "left_anti")
         .observe(observed, F.count(F.lit(1)).alias("rows"))
         .write.mode("append").option("compression", "zstd").partitionBy("received_month").parquet(self._path(name)))
        return observed.get["rows"]

    def save_files(self, files: DataFrame, batch: int) -> None:
        """Record that the lines of ``files`` (source_file, received_us) are merged."""
        files.select("source_file", "received_us", F.lit(batch).cast("bigint").alias("batch")).write.mode(
            "append").parquet(self._path("files"))


def landed_files(lines: DataFrame) -> DataFrame:
    """The files that lines come from: source_file and received_us."""
    return lines.select("source_file", F.unix_micros("received_at").alias("received_us")).distinct()


def clean_reports_into(store: ReportStore, lines: DataFrame) -> DataFrame:
    """Ingest all of ``lines`` as one batch and return the reports table."""
    batch = store.next_batch()
    store.merge(lines, batch)
    store.save_files(landed_files(lines), batch)
    return store.reports()


def pending_files(store: ReportStore, lines: DataFrame) -> DataFrame:
    """The files of ``lines`` that the store has not taken yet (source_file, received_us).

    They are stored and usually few, so that the lines need no shuffle to be joined with them.
    """
    key = ["source_file", "received_us"]
    return stored_small(landed_files(lines).join(store.files().select(*key), key, "left_anti"))


def lines_received(lines: DataFrame, start_us: int, end_us: int) -> DataFrame:
    """The lines received from ``start_us`` until before ``end_us``.

    The bounds are constants, so the scan skips the parts of the table outside them.
    """
    received = F.col("received_at")
    return lines.where(
        (received >= F.timestamp_micros(F.lit(start_us))) & (received < F.timestamp_micros(F.lit(end_us)))
    )


def ingest_all(store: ReportStore, lines: DataFrame, span: dt.timedelta = dt.timedelta(days=365),
               max_batches: int | None = None) -> int:
    """Ingest the files not taken yet in received_at order, batch after batch,
    until caught up (or ``max_batches`` taken).

    A batch holds the files received within ``span`` of the earliest one left, and reads
    only the lines received in that time.  The files taken are saved after every batch, so
    a new call, in this process or another, resumes where the last one stopped.  Returns
    batches taken.
    """
    key = ["source_file", "received_us"]
    pending = pending_files(store, lines)
    start = pending.agg(F.min("received_us")).first()[0]
    taken = 0
    while start is not None and (max_batches is None or taken < max_batches):
        end = start + span // dt.timedelta(microseconds=1)
        files = pending.where(F.col("received_us").between(start, end - 1))
        chunk = lines_received(lines, start, end).withColumn("received_us", F.unix_micros("received_at"))
        batch = store.next_batch()
        store.merge(chunk.join(files, key, "left_semi").select(*lines.columns), batch)
        store.save_files(files, batch)
        taken += 1
        start = pending.where(F.col("received_us") >= end).agg(F.min("received_us")).first()[0]
    return taken


def ingest_landed_files(store: ReportStore, folder: str) -> dict | None:
    """Ingest the report text files under ``folder`` that the store has not taken yet.

    Each report gets its file and byte offset, and its received_at is when the file was last
    written.  Returns the batch's counts, or None if there was no new file.
    """
    checkpoint_root(store.spark)
    key = ["source_file", "received_us"]
    files = landed_text_files(store.spark, folder).withColumn("received_us", F.unix_micros("received_at"))
    pending = files.join(store.files().select(*key), key, "left_anti").checkpoint()
    since = pending.agg(F.min("received_at")).first()[0]
    if since is None:
        return None
    lines = read_positioned_lines(store.spark, folder, since).withColumn("received_us", F.unix_micros("received_at"))
    batch = store.next_batch()
    # Stored, so that the files are not read anew for each table that is filled.
    chunk = lines.join(pending.select(*key), key, "left_semi").drop("received_us").checkpoint()
    counts = store.merge(chunk, batch, placed=True)
    store.save_files(pending, batch)
    return counts


def clean_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the report table into a fresh store and return its reports."""
    store = ReportStore(spark, fresh_work_dir(spark, "clean-reports"))
    return clean_reports_into(store, load_report_lines(spark, data_dir))


def incremental_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the report table batch by batch, as files landed, into a fresh
    store and return the final reports table."""
    store = ReportStore(spark, fresh_work_dir(spark, "ingest"))
    ingest_all(store, load_report_lines(spark, data_dir))
    return store.reports()


EXPORT_SCHEMA = (
    "source_file string, line_offset bigint, sighted_at bigint, reported_at bigint, "
    "location string, shape string, duration string, description string, raw string, "
    "year string"
)


def export_by_year(reports: DataFrame, output_dir: str,
                   max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write parsed reports into one folder per year reported
    (``year=<year>``; a NULL year gets Spark's default partition folder) and
    return the rows read back.  An existing ``output_dir`` is refused.

    Rows are range-partitioned by (year, position) before the write, so
    each task writes a run of keys: a few files per year instead of one per
    task and year, and a year holding a third of all reports is split across
    tasks by position.  Files hold at most ``max_records_per_file`` rows.
    """
    spark = reports.sparkSession
    with_year = cleaning.with_report_year(reports).repartitionByRange(
        "year", "source_file", "line_offset"
    )
    (
        with_year.write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("year")
        .parquet(output_dir)
    )
    # The schema keeps year a string: '1996' must not come back as a number.
    return spark.read.schema(EXPORT_SCHEMA).parquet(output_dir)


def export_reports_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the parsed report table by year into a fresh folder."""
    reports = cleaning.parse_reports(load_report_lines(spark, data_dir).drop("received_at"))
    return export_by_year(reports, fresh_work_dir(spark, "reports-by-year"))


def main(argv: list[str] | None = None) -> None:
    """Command line: ingest landed lines into a store, batch by batch."""
    import argparse

    from sightline.session import build_session

    parser = argparse.ArgumentParser(description="Ingest report lines into a typed reports table.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--lines", help="Parquet table of report lines")
    source.add_argument("--landing", help="folder of report text files; all new ones are one batch")
    parser.add_argument("--store", required=True, help="store folder (created when missing)")
    parser.add_argument("--span-days", type=int, default=365, help="received_at span of one batch")
    parser.add_argument("--max-batches", type=int, help="stop after this many batches")
    args = parser.parse_args(argv)
    spark = build_session(app_name="sightline-ingest")
    store = ReportStore(spark, args.store)
    if args.landing:
        print(ingest_landed_files(store, args.landing) or "no new files")
    else:
        taken = ingest_all(store, spark.read.parquet(args.lines), dt.timedelta(days=args.span_days),
                           args.max_batches)
        print(f"batches taken: {taken}")
    spark.stop()


if __name__ == "__main__":
    main()
