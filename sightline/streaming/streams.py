"""Structured Streaming versions of the report jobs.

Lines arrive as files landing in a folder: Parquet with the ``report_lines``
columns, or report text.  Every query keeps its progress and state in a
checkpoint folder, so it can be stopped and started again without losing or
doubling a line.

* Counts whose key set is small and bounded (shapes, US state-years,
  months) run in complete mode.  Each micro-batch writes the whole result
  under its batch id, and a run removes its own results but the last two.
* Arrival counts keep no state.  Each micro-batch writes its own counts per
  day and file under its batch id, and readers add them up.
* Clean reports go to an ingest store, which inserts a line only if its
  position is absent, however late it arrives.

For large state, set ``spark.sql.streaming.stateStore.providerClass`` to
the RocksDB provider before the first start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sightline.functions import fields as fx
from sightline.operators import cleaning, counting
from sightline.plans.ingest import ReportStore
from sightline.session import folder_exists, remove_folder
from sightline.sources.tables import REPORT_LINES_SCHEMA

def read_landed_lines(spark: SparkSession, folder: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of report lines from Parquet files landing in ``folder``,
    taken oldest file first."""
    reader = spark.readStream.schema(REPORT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_landed_text(spark: SparkSession, folder: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of report lines (column ``value``) from text files landing
    anywhere below ``folder``.  A line ends as in ``read_report_lines``."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder)


def _start(result: DataFrame, batch_writer, checkpoint_dir: str, mode: str,
           available_now: bool, name: str, state_partitions: int | None) -> StreamingQuery:
    """Start the query; ``state_partitions`` sets its number of state
    partitions, which Spark fixes at the first start of a checkpoint.

    Streaming aggregations are not coalesced adaptively, so a stream whose
    key set is small runs far faster with few partitions.  The session's
    own setting is restored once the query has started.
    """
    writer = (
        result.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(name)
        .foreachBatch(batch_writer)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    spark = result.sparkSession
    if not state_partitions:
        return writer.start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _small_state(lines: DataFrame, state_partitions: int | None) -> int:
    """State partitions for a stream whose keys are few and bounded."""
    return state_partitions or lines.sparkSession.sparkContext.defaultParallelism


# Results that a run leaves at its sink: the last one, and the one before for
# readers that have just started on it.
KEPT_RESULTS = 2


def _append_batch(batch: DataFrame, batch_id: int, sink: str) -> str:
    """Append the batch's rows at ``sink``/batch_id=<id>; return that folder.

    A micro-batch replayed after a crash appends the same rows again, and the
    readers below collapse such repeats.
    """
    folder = f"{sink}/batch_id={batch_id}"
    batch.write.mode("append").parquet(folder)
    return folder


def _write_results(sink: str, result=lambda batch: batch):
    """Batch writer for whole results.  It removes results that it wrote
    itself in this run, once newer ones are complete."""
    made: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        is_new = not folder_exists(spark, f"{sink}/batch_id={batch_id}")
        folder = _append_batch(result(batch), batch_id, sink)
        if is_new:
            made.append(folder)
        while len(made) > KEPT_RESULTS:
            remove_folder(spark, made.pop(0))

    return write


def read_latest_result(spark: SparkSession, sink: str) -> DataFrame:
    """The result a complete-mode query wrote last (its highest batch id).

    Rows a replayed batch appended twice are identical and collapse.
    """
    versions = spark.read.parquet(sink)
    latest = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id").eqNullSafe(F.lit(latest))).drop("batch_id").distinct()


def start_shape_counts(lines: DataFrame, sink: str, checkpoint_dir: str,
                       available_now: bool = False,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Keep report counts per shape in the table at ``sink``."""
    counts = counting.count_by_shape(cleaning.parse_reports(lines.select("value")))
    return _start(counts, _write_results(sink), checkpoint_dir, "complete", available_now,
                  "shape_counts", _small_state(lines, state_partitions))


def start_top_shapes(lines: DataFrame, sink: str, checkpoint_dir: str, k: int = 10,
                     available_now: bool = False,
                     state_partitions: int | None = None) -> StreamingQuery:
    """Keep the current k most reported shapes in the table at ``sink``."""
    counts = counting.count_by_shape(cleaning.parse_reports(lines.select("value")))

    write = _write_results(sink, lambda batch: counting.top_k_by_count(batch, k))
    return _start(counts, write, checkpoint_dir, "complete", available_now, "top_shapes",
                  _small_state(lines, state_partitions))


def start_state_year_counts(lines: DataFrame, state_codes: DataFrame, sink: str,
                            checkpoint_dir: str, available_now: bool = False,
                            state_partitions: int | None = None) -> StreamingQuery:
    """Keep reports per US state and year reported in the table at ``sink``.

    Late rows with old reported dates still count in their year: the key is
    the year reported, not an event-time window, so no group is ever closed.
    """
    keyed = cleaning.state_year_rows(lines.select("value"), state_codes)
    counts = counting.count_by_state_year(keyed)
    return _start(counts, _write_results(sink), checkpoint_dir, "complete", available_now,
                  "state_year_counts", _small_state(lines, state_partitions))


def start_arrival_window_counts(lines: DataFrame, sink: str, checkpoint_dir: str,
                                available_now: bool = False,
                                state_partitions: int | None = None) -> StreamingQuery:
    """Keep per-day, per-file line counts (all and well-formed) at ``sink``.

    Days are UTC calendar days of received_at.  Lines may arrive in any
    order.  The counts of a micro-batch lie under its batch id.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        per_file = batch.groupBy(fx.utc_midnight(fx.utc_day("received_at")).alias("window_start"), "source_file").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(fx.is_well_formed("value")).alias("parsed"),
        )
        _append_batch(per_file, batch_id, sink)

    return _start(lines.select("received_at", "source_file", "value"), write, checkpoint_dir, "append",
                  available_now, "arrival_window_counts", state_partitions)


def read_arrival_window_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Per day: lines, parsed, rejected and distinct files, over all batches.

    The counts of a replayed batch are equal, so the largest stands for both.
    """
    counts = spark.read.parquet(sink).groupBy("batch_id", "window_start", "source_file").agg(
        F.max("lines").alias("lines"), F.max("parsed").alias("parsed")
    )
    per_file = counts.groupBy("window_start", "source_file").agg(
        F.sum("lines").alias("lines"), F.sum("parsed").alias("parsed")
    )
    return per_file.groupBy("window_start").agg(
        F.sum("lines").alias("lines"),
        F.sum("parsed").alias("parsed"),
        (F.sum("lines") - F.sum("parsed")).alias("rejected"),
        F.count(F.lit(1)).alias("files"),
    )


def start_late_report_counts(lines: DataFrame, sink: str, checkpoint_dir: str,
                             late_after_days: int = 30,
                             available_now: bool = False,
                             state_partitions: int | None = None) -> StreamingQuery:
    """Keep, per UTC month of arrival, parsed lines, lines with a real
    reported day, and those reported more than ``late_after_days`` days
    before the day they arrived."""
    wf = fx.is_well_formed("value")
    reported = fx.calendar_date(fx.coerce_date(fx.field("value", fx.REPORTED_AT)))
    arrived = fx.utc_day("received_at")
    month = fx.utc_midnight(F.trunc(arrived, "month"))
    rows = lines.select(
        month.alias("month_start"),
        wf.alias("parsed"),
        (wf & reported.isNotNull()).alias("dated"),
        (wf & (F.datediff(arrived, reported) > late_after_days)).alias("late"),
    )
    counts = rows.groupBy("month_start").agg(
        F.count_if("parsed").alias("parsed"),
        F.count_if("dated").alias("dated"),
        F.count_if(F.coalesce(F.col("late"), F.lit(False))).alias("late"),
    )
    return _start(counts, _write_results(sink), checkpoint_dir, "complete", available_now,
                  "late_report_counts", _small_state(lines, state_partitions))


def start_clean_reports(lines: DataFrame, sink: str, checkpoint_dir: str,
                        available_now: bool = False,
                        state_partitions: int | None = None) -> StreamingQuery:
    """Parse arriving lines into the ingest store at ``sink``, malformed ones
    into its quarantine, one row per file position.

    A line is inserted if its position is absent, so copies, replayed batches
    and files that land late all leave each position there once.  Read the
    tables with ``ReportStore(spark, sink)``.
    """
    store = ReportStore(lines.sparkSession, sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, batch_id + 1)

    return _start(lines, write, checkpoint_dir, "append", available_now, "clean_reports", state_partitions)


def start_text_reports(lines: DataFrame, state_codes: DataFrame, sink: str, checkpoint_dir: str,
                       available_now: bool = False,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Keep both reports in one table at ``sink``, from lines with only a
    ``value``: report ('shapes' or 'state_years'), item and report_count."""
    reports = cleaning.parse_reports(lines.select("value"))
    keyed = cleaning.with_state(cleaning.with_report_year(reports)).select("shape", "year", "state").join(
        state_codes.select(F.col("code").alias("us_code")), F.col("state") == F.col("us_code"), "left"
    )
    state_year = F.when(
        F.col("us_code").isNotNull() & F.col("year").isNotNull(), F.concat_ws(" ", "state", "year")
    )
    items = keyed.select(F.explode(F.array(
        F.struct(F.lit("shapes").alias("report"), F.col("shape").alias("item")),
        F.struct(F.lit("state_years").alias("report"), state_year.alias("item")),
    )).alias("i")).select("i.*").where("item is not null")
    counts = items.groupBy("report", "item").agg(F.count(F.lit(1)).alias("report_count"))
    return _start(counts, _write_results(sink), checkpoint_dir, "complete", available_now, "text_reports",
                  _small_state(lines, state_partitions))


def main(argv: list[str] | None = None) -> None:
    """Command line: run one stream over a landing folder until stopped, or
    once over what has landed with ``--available-now``."""
    import argparse

    from sightline.session import build_session
    from sightline.sources.tables import us_state_codes

    starters = {
        "shape-counts": start_shape_counts,
        "top-shapes": start_top_shapes,
        "arrival-windows": start_arrival_window_counts,
        "late-reports": start_late_report_counts,
        "clean-reports": start_clean_reports,
    }
    by_state = {"state-year-counts": start_state_year_counts, "text-reports": start_text_reports}
    parser = argparse.ArgumentParser(description="Keep report counts up to date as lines land.")
    parser.add_argument("stream", choices=sorted([*starters, *by_state]))
    parser.add_argument("--landing", required=True, help="folder where line files land")
    parser.add_argument("--text", action="store_true",
                        help="report text lands, not Parquet (shape, top-shape, state-year and text-report streams)")
    parser.add_argument("--sink", required=True, help="folder the stream appends its results to")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of this stream")
    parser.add_argument("--states", help="Parquet table of US codes (state-year-counts, text-reports)")
    parser.add_argument("--max-files-per-trigger", type=int)
    parser.add_argument("--state-partitions", type=int,
                        help="state partitions, fixed at the first start of a checkpoint")
    parser.add_argument("--available-now", action="store_true")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"sightline-{args.stream}")
    read = read_landed_text if args.text else read_landed_lines
    lines = read(spark, args.landing, args.max_files_per_trigger)
    if args.stream in by_state:
        codes = us_state_codes(spark.read.parquet(args.states))
        query = by_state[args.stream](lines, codes, args.sink, args.checkpoint,
                                      available_now=args.available_now,
                                      state_partitions=args.state_partitions)
    else:
        query = starters[args.stream](lines, args.sink, args.checkpoint,
                                      available_now=args.available_now,
                                      state_partitions=args.state_partitions)
    query.awaitTermination()
    spark.stop()


if __name__ == "__main__":
    main()
