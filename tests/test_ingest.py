"""The ingest store: merging copies, quarantine, reruns and resuming.
Report lines built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from sightline.plans import ingest
from sightline.sources.tables import REPORT_LINES_SCHEMA
from tests.conftest import rows_of, shuffles


def _clean_expected(spark, lines):
    """One parsed row per distinct well-formed position, built the plain way."""
    from sightline.operators import cleaning
    from sightline.operators.quality import distinct_positions

    return rows_of(cleaning.parse_reports(distinct_positions(lines)).select(*ingest.REPORT_COLUMNS))


def test_rerun_changes_nothing(spark, tmp_path, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "report_lines.parquet"))
    store = ingest.ReportStore(spark, str(tmp_path / "store"))
    first = rows_of(ingest.clean_reports_into(store, lines))
    quarantine = rows_of(store.quarantine())
    second = rows_of(ingest.clean_reports_into(store, lines))
    assert first == second == _clean_expected(spark, lines)
    assert rows_of(store.quarantine()) == quarantine
    assert {r.reason for r in store.quarantine().collect()} <= {"null_line", "field_count"}


def test_resume_and_repeat_give_the_same_tables(spark, tmp_path, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "report_lines.parquet"))
    span = dt.timedelta(days=200)
    path = str(tmp_path / "store")
    assert ingest.ingest_all(ingest.ReportStore(spark, path), lines, span, max_batches=2) == 2
    # A new store object on the same folder resumes from the saved progress.
    resumed = ingest.ReportStore(spark, path)
    assert resumed.next_batch() == 3
    # Merging files already taken adds nothing.
    taken = lines.join(resumed.files().select("source_file"), "source_file", "left_semi").select(lines.columns)
    again = resumed.merge(taken, 3)
    assert again["new_reports"] == 0 and again["new_quarantined"] == 0
    ingest.ingest_all(resumed, lines, span)
    one_shot = ingest.ReportStore(spark, str(tmp_path / "one"))
    ingest.clean_reports_into(one_shot, lines)
    assert rows_of(resumed.reports()) == rows_of(one_shot.reports()) == _clean_expected(spark, lines)
    assert rows_of(resumed.quarantine()) == rows_of(one_shot.quarantine())


def test_late_copy_merges_into_existing_row(spark, tmp_path):
    t = dt.datetime(2008, 5, 1, 12, 0)
    row = ("landing/a.tsv", 10, t, "1\t2\t T, CA\tdisk\t\tx")
    store = ingest.ReportStore(spark, str(tmp_path / "store"))
    store.merge(spark.createDataFrame([row, ("landing/a.tsv", 20, t, "bad")], REPORT_LINES_SCHEMA), 1)
    counts = store.merge(spark.createDataFrame([row, row], REPORT_LINES_SCHEMA), 2)
    assert counts["new_reports"] == 0
    assert store.reports().count() == 1 and store.quarantine().count() == 1


def test_resume_from_another_time_zone(spark, tmp_path, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "report_lines.parquet"))
    span = dt.timedelta(days=200)
    path = str(tmp_path / "store")
    ingest.ingest_all(ingest.ReportStore(spark, path), lines, span, max_batches=1)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        resumed = ingest.ReportStore(spark, path)
        ingest.ingest_all(resumed, lines, span)
        got = rows_of(resumed.reports())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == _clean_expected(spark, lines)


def test_run_counts_reconcile(spark, tmp_path, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "report_lines.parquet"))
    store = ingest.ReportStore(spark, str(tmp_path / "store"))
    ingest.clean_reports_into(store, lines)
    ingest.clean_reports_into(store, lines)
    runs = sorted(store.runs().collect(), key=lambda r: r.batch)
    assert [r.batch for r in runs] == [1, 2]
    assert runs[0].lines_read == runs[1].lines_read == lines.count()
    assert runs[0].new_reports == store.reports().count()
    assert runs[0].new_quarantined == store.quarantine().count()
    assert runs[1].new_reports == 0 and runs[1].new_quarantined == 0
    # A batch that is merged again still counts once.
    store.merge(lines, 1)
    assert sorted(store.runs().collect(), key=lambda r: r.batch) == runs


def test_files_that_become_visible_late_are_taken(spark, tmp_path):
    t = dt.datetime(2008, 5, 1, 12, 0)
    seen = [("b.tsv", 0, t, "1\t2\t T, CA\tdisk\t\tx"), ("b.tsv", 30, t, "bad")]
    late = [("a.tsv", 0, t, "1\t2\t T, CA\toval\t\ty"), ("c.tsv", 0, t - dt.timedelta(days=40), "1\t2\t U, CA\tegg\t\tz")]
    store = ingest.ReportStore(spark, str(tmp_path / "store"))
    assert ingest.ingest_all(store, spark.createDataFrame(seen, REPORT_LINES_SCHEMA)) == 1
    lines = spark.createDataFrame(seen + late, REPORT_LINES_SCHEMA)
    assert ingest.ingest_all(store, lines) == 1 and ingest.ingest_all(store, lines) == 0
    assert rows_of(store.reports()) == _clean_expected(spark, lines)
    assert store.quarantine().count() == 1


def test_a_batch_reads_only_the_time_it_covers(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "report_lines.parquet"))
    times = sorted(r[0] for r in lines.selectExpr("unix_micros(received_at)").distinct().collect())
    start, end = times[0], times[-1]
    batch = ingest.lines_received(lines, start, end)
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    try:
        plan = batch._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThanOrEqual(received_at," in pushed and "LessThan(received_at," in pushed
    got = {r[0] for r in batch.selectExpr("unix_micros(received_at)").collect()}
    assert got == {t for t in times if start <= t < end}


def test_lines_of_a_batch_are_shuffled_once(spark, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "report_lines.parquet"))
    assert shuffles(ingest.batch_positions(lines)) == 1
    assert ingest.batch_positions(lines).count() == lines.distinct().count()
    assert shuffles(ingest.batch_positions(lines, placed=True)) == 0


def test_files_left_to_take_are_joined_without_a_shuffle(spark, tmp_path, sf0001):
    lines = spark.read.parquet(os.path.join(sf0001, "report_lines.parquet"))
    files = ingest.pending_files(ingest.ReportStore(spark, str(tmp_path / "store")), lines)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keyed = lines.selectExpr("*", "unix_micros(received_at) AS received_us")
        assert shuffles(keyed.join(files.where("received_us > 0"), ["source_file", "received_us"], "left_semi")) == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
