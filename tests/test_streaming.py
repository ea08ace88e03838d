"""Streaming jobs stopped and restarted from their checkpoints must end with
the batch result over all rows.  Report content is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from sightline.operators import cleaning, counting
from sightline.operators.quality import distinct_positions
from sightline.plans.ingest import ReportStore
from sightline.sources.tables import REPORT_LINES_SCHEMA
from sightline.streaming import streams
from tests.conftest import rows_of

UTC = dt.timezone.utc


def _land(folder, name, rows, stamp):
    table = pa.table({
        "source_file": pa.array([r[0] for r in rows], pa.string()),
        "line_offset": pa.array([r[1] for r in rows], pa.int64()),
        "received_at": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
        "value": pa.array([r[3] for r in rows], pa.string()),
    })
    path = os.path.join(folder, name)
    pq.write_table(table, path)
    os.utime(path, (stamp, stamp))


def _chunks():
    t1 = dt.datetime(2008, 1, 5, 10, tzinfo=UTC)
    t2 = dt.datetime(2008, 1, 5, 11, tzinfo=UTC)
    t3 = dt.datetime(2008, 3, 9, 8, tzinfo=UTC)
    first = [
        ("a.tsv", 0, t1, "19971010\t19980101\t X, CA\tdisk\t1 min\tbright"),
        ("a.tsv", 10, t1, "19971010\t19980101\t X, CA\tdisk\t1 min\tbright"),
        ("a.tsv", 20, t1, "R\t\t Y, WA\t\t\t"),
        ("a.tsv", 20, t1, "R\t\t Y, WA\t\t\t"),
        ("b.tsv", 0, t2, "only\tthree\tfields"),
        ("b.tsv", 9, t2, None),
    ]
    second = [
        ("c.tsv", 0, t3, "20070101\t20080301\t Z, OR\tLight\t\tlow"),
        ("c.tsv", 5, t3, "20070101\t20080301\t Z, ON\tlight\t\tlow"),
        ("a.tsv", 20, t1, "R\t\t Y, WA\t\t\t"),
        ("late.tsv", 0, t1 - dt.timedelta(days=30), "1\t20080101\t Y, WA\tegg\t\t"),
    ]
    return first, second


def _run_twice(spark, tmp_path, start):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    first, second = _chunks()
    base = 1_700_000_000
    for i, chunk in enumerate((first, second)):
        _land(landing, f"part-{i}.parquet", chunk, base + i)
        query = start(streams.read_landed_lines(spark, landing, 1), sink, checkpoint)
        query.awaitTermination()
    batch = spark.createDataFrame(
        [(f, o, t.replace(tzinfo=None), v) for f, o, t, v in first + second], REPORT_LINES_SCHEMA
    )
    return sink, batch


def test_shape_counts_survive_restart(spark, tmp_path):
    sink, batch = _run_twice(
        spark, tmp_path, lambda s, out, ck: streams.start_shape_counts(s, out, ck, available_now=True)
    )
    expected = counting.count_by_shape(cleaning.parse_reports(batch.select("value")))
    assert rows_of(streams.read_latest_result(spark, sink)) == rows_of(expected)


def test_state_year_counts_survive_restart(spark, tmp_path):
    codes = spark.createDataFrame([("CA",), ("OR",), ("WA",)], "code string")
    sink, batch = _run_twice(
        spark, tmp_path,
        lambda s, out, ck: streams.start_state_year_counts(s, codes, out, ck, available_now=True),
    )
    expected = counting.state_year_report(batch, codes)
    assert rows_of(streams.read_latest_result(spark, sink)) == rows_of(expected)


def test_clean_reports_survive_restart_and_merge_copies(spark, tmp_path):
    sink, batch = _run_twice(
        spark, tmp_path, lambda s, out, ck: streams.start_clean_reports(s, out, ck, available_now=True)
    )
    expected = cleaning.parse_reports(distinct_positions(batch)).select(
        "source_file", "line_offset", "received_at", *cleaning.REPORT_COLUMNS, "raw"
    )
    store = ReportStore(spark, sink)
    assert rows_of(store.reports()) == rows_of(expected)
    reasons = sorted(r.reason for r in store.quarantine().collect())
    assert reasons == ["field_count", "null_line"]


def test_arrival_windows_survive_restart(spark, tmp_path):
    sink, _ = _run_twice(
        spark, tmp_path,
        lambda s, out, ck: streams.start_arrival_window_counts(s, out, ck, available_now=True),
    )
    rows = {r.window_start.date(): (r.lines, r.parsed, r.rejected, r.files)
            for r in streams.read_arrival_window_counts(spark, sink).collect()}
    assert rows == {dt.date(2007, 12, 6): (1, 1, 0, 1), dt.date(2008, 1, 5): (7, 5, 2, 2), dt.date(2008, 3, 9): (2, 2, 0, 1)}


def test_top_shapes_and_late_reports_survive_restart(spark, tmp_path):
    (tmp_path / "top").mkdir()
    sink, batch = _run_twice(
        spark, tmp_path / "top", lambda s, out, ck: streams.start_top_shapes(s, out, ck, k=2, available_now=True)
    )
    expected = counting.top_k_by_count(counting.count_by_shape(cleaning.parse_reports(batch.select("value"))), 2)
    assert rows_of(streams.read_latest_result(spark, sink)) == rows_of(expected)
    (tmp_path / "late").mkdir()
    sink, _ = _run_twice(
        spark, tmp_path / "late", lambda s, out, ck: streams.start_late_report_counts(s, out, ck, available_now=True)
    )
    rows = {r.month_start.date(): (r.parsed, r.dated, r.late) for r in streams.read_latest_result(spark, sink).collect()}
    assert rows == {dt.date(2007, 12, 1): (1, 1, 0), dt.date(2008, 1, 1): (5, 2, 2), dt.date(2008, 3, 1): (2, 2, 0)}


def test_text_streams_and_the_number_of_stored_results(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    codes = spark.createDataFrame([("CA",), ("OR",)], "code string")
    for i in range(5):
        (landing / f"{i}.tsv").write_text(f"1\t200{i}0101\t X, CA\tdisk\t\ta\r\nbad\n1\t1\t Y, ON\t\t\tb\n")
        os.utime(landing / f"{i}.tsv", (1_700_000_000 + i,) * 2)
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    lines = streams.read_landed_text(spark, str(landing), 1)
    streams.start_text_reports(lines, codes, sink, checkpoint, available_now=True).awaitTermination()
    got = {(r.report, r.item): r.report_count for r in streams.read_latest_result(spark, sink).collect()}
    assert got == {("shapes", "disk"): 5, ("shapes", "none"): 5, **{("state_years", f"CA 200{i}"): 1 for i in range(5)}}
    assert len([d for d in os.listdir(sink) if d.startswith("batch_id=")]) == streams.KEPT_RESULTS


def test_an_empty_result_can_be_read(spark, tmp_path):
    counts = spark.createDataFrame([], "shape string, report_count bigint")
    streams._append_batch(counts, 0, str(tmp_path / "sink"))
    assert streams.read_latest_result(spark, str(tmp_path / "sink")).collect() == []


def test_replayed_batch_is_collapsed_by_the_readers(spark, tmp_path):
    """A batch written twice (as after a crash before its commit) reads once."""
    counts = spark.createDataFrame([("disk", 3), ("cone", 1)], "shape string, report_count bigint")
    sink = str(tmp_path / "sink")
    for batch_id in (0, 1, 1):
        streams._append_batch(counts, batch_id, sink)
    assert rows_of(streams.read_latest_result(spark, sink)) == rows_of(counts)
