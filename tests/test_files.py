"""Text input and output: line endings, layouts, order and refusal to
overwrite.  All report content is made up for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from sightline.operators import cleaning
from sightline.plans import ingest, jobs
from sightline.sources.tables import REPORT_LINES_SCHEMA
from sightline.sources.text import read_report_lines, read_text_lines
from tests.conftest import rows_of

T0 = dt.datetime(2008, 1, 1)


def _lines(spark, values):
    return spark.createDataFrame(
        [("f.tsv", i, T0, v) for i, v in enumerate(values)], REPORT_LINES_SCHEMA
    )


def _file_text(folder):
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return b"".join(open(p, "rb").read() for p in parts)


def test_reader_handles_every_line_ending(spark, tmp_path):
    root = tmp_path / "landed"
    (root / "landing" / "2008").mkdir(parents=True)
    (root / "landing" / "2008" / "a.tsv").write_bytes(b"one\r\ntwo\n\nthree\rfour\n")
    (root / "b.tsv").write_bytes(b"x\ty\n")
    (root / "empty.tsv").write_bytes(b"")
    rows = sorted((r.source_file, r.value) for r in read_report_lines(spark, str(root)).collect())
    assert rows == sorted([
        ("landing/2008/a.tsv", "one"), ("landing/2008/a.tsv", "two"), ("landing/2008/a.tsv", ""),
        ("landing/2008/a.tsv", "three"), ("landing/2008/a.tsv", "four"), ("b.tsv", "x\ty"),
    ])


def test_top_shapes_job_writes_both_layouts(spark, tmp_path):
    values = (["1\t2\t T, CA\tdisk\t\t"] * 3 + ["1\t2\t T, CA\t \t\t"] * 2
              + ["1\t2\t T, CA\tcone\t\t"] * 2 + ["bad line"])
    top_dir, counts_dir = str(tmp_path / "final"), str(tmp_path / "intermediate")
    jobs.run_top_shapes(_lines(spark, values), top_dir, counts_dir)
    assert _file_text(top_dir) == b"3\tdisk\n2\t\n2\tcone\n"
    assert _file_text(counts_dir) == b"\t2\ncone\t2\ndisk\t3\n"


def test_state_year_job_sorts_by_state_then_year_text(spark, tmp_path):
    codes = spark.createDataFrame([("CA",), ("WA",)], "code string")
    values = ["1\t19990101\t T, WA\ts\t\t", "1\t\t T, CA\ts\t\t", "1\t20010101\t T, CA\ts\t\t",
              "1\t19990101\t T, CA\ts\t\t", "1\t19990101\t T, CA\ts\t\t"]
    out = str(tmp_path / "out")
    jobs.run_state_year_report(_lines(spark, values), codes, out)
    assert _file_text(out) == b"CA 1999\t2\nCA 2001\t1\nCA none\t1\nWA 1999\t1\n"


def test_existing_output_folder_is_refused_and_kept(spark, tmp_path):
    out = tmp_path / "taken"
    out.mkdir()
    (out / "keep.txt").write_text("keep")
    with pytest.raises(Exception):
        jobs.run_top_shapes(_lines(spark, ["1\t2\t3\t4\t5\t6"]), str(out))
    assert sorted(os.listdir(out)) == ["keep.txt"]


def test_sorted_output_spans_many_files_in_name_order(spark, tmp_path):
    counts = spark.range(0, 500).select(
        F.format_string("shape%03d", "id").alias("shape"), F.lit(1).cast("bigint").alias("report_count")
    ).repartition(7)
    out = str(tmp_path / "shapes")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.shape_count_lines(counts).write.text(out)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(glob.glob(os.path.join(out, "part-*"))) > 1
    lines = _file_text(out).decode().splitlines()
    assert lines == [f"shape{i:03d}\t1" for i in range(500)]


def test_export_by_year_round_trip(spark, tmp_path):
    values = ["1\t19960202\ta\tb\tc\td", "1\t0\ta\tb\tc\td", "1\t995\ta\tb\tc\td",
              "1\t-19960202\ta\tb\tc\td", "1\t19960202\ta\tb\tc\td"]
    reports = cleaning.parse_reports(_lines(spark, values).drop("received_at"))
    out = str(tmp_path / "by_year")
    back = ingest.export_by_year(reports, out)
    years = sorted((r.line_offset, r.year) for r in back.collect())
    assert years == [(0, "1996"), (1, "none"), (2, None), (3, "-199"), (4, "1996")]
    assert sorted(os.path.basename(p) for p in glob.glob(out + "/year=*")) == [
        "year=-199", "year=1996", "year=__HIVE_DEFAULT_PARTITION__", "year=none"]
    with pytest.raises(Exception):
        ingest.export_by_year(reports, out)


def test_saved_shape_count_files_are_read_and_ranked(spark, tmp_path):
    from sightline.operators.saved import read_shape_count_files
    from sightline.sources.tables import SAVED_OUTPUTS_SCHEMA

    folder = tmp_path / "intermediate"
    folder.mkdir()
    (folder / "part-00000").write_bytes(b"\t37\ncone 4\ndisk\t+5\r\ndisk\t2\noval\t9\n")
    (folder / "part-00001").write_bytes(b"disk\t3\n\nsphere\t-1\n")
    rows = sorted((r.source_file, r.shape, r.report_count)
                  for r in read_shape_count_files(spark, str(folder)).collect())
    # The reader ends lines at CRLF, so the CRLF line is a valid count here.
    assert rows == [("part-00000", "", 37), ("part-00000", "disk", 2), ("part-00000", "disk", 5),
                    ("part-00000", "oval", 9), ("part-00001", "disk", 3),
                    ("part-00001", "sphere", -1)]

    run = "runs/r1/shapecount/intermediate/output"
    t0 = dt.datetime(2006, 1, 1)
    saved_rows = [(run, "part-00000", i, t0, v) for i, v in
                  enumerate(["a\t5", "b\t9", "a\t5", "c\t10", "d\t1"], start=1)]
    saved_df = spark.createDataFrame(saved_rows, SAVED_OUTPUTS_SCHEMA)
    out = str(tmp_path / "ranked")
    jobs.run_rank_saved_shape_counts(saved_df, out, k=2)
    written = glob.glob(os.path.join(out, "output_dir=*", "part-*"))
    text = b"".join(open(p, "rb").read() for p in sorted(written) if os.path.getsize(p))
    assert text == b"10\ta\n10\tc\n"


def test_top_shapes_from_the_command_line(tmp_path):
    import pathlib
    import subprocess
    import sys

    landing = tmp_path / "landing"
    landing.mkdir()
    # made-up report lines, one malformed
    (landing / "a.tsv").write_bytes(
        b"1\t2\t T, CA\tdisk\t\tx\r\n1\t2\t T, CA\tdisk\t\ty\n1\t2\t T, CA\tcone\t\tz\nbroken\n"
    )
    out = tmp_path / "top"
    repo = pathlib.Path(__file__).resolve().parents[1]
    done = subprocess.run(
        [sys.executable, "-m", "sightline.plans.jobs", "top-shapes", "--input", str(landing),
         "--output", str(out)],
        cwd=repo, capture_output=True, timeout=600,
        env={**os.environ, "PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"},
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert _file_text(str(out)) == b"2\tdisk\n1\tcone\n"


def test_write_layout_rejects_an_unknown_layout(spark, tmp_path):
    counts = spark.createDataFrame([("disk", 1)], "shape string, report_count bigint")
    with pytest.raises(ValueError):
        jobs.write_layout(counts, str(tmp_path / "x"), "csv")
    jobs.write_layout(counts, str(tmp_path / "shapes"), "shapes")
    assert _file_text(str(tmp_path / "shapes")) == b"disk\t1\n"


def test_reader_keeps_file_names_with_spaces_and_signs(spark, tmp_path):
    root = tmp_path / "land ing"
    (root / "my dir").mkdir(parents=True)
    (root / "my dir" / "x 1%+2.tsv").write_bytes(b"a\tb\n")
    rows = [(r.source_file, r.value) for r in read_report_lines(spark, str(root)).collect()]
    assert rows == [("my dir/x 1%+2.tsv", "a\tb")]


def test_reader_accepts_a_relative_folder(spark, tmp_path):
    """Relative to the working folder of Spark's default file system."""
    (tmp_path / "landed" / "sub").mkdir(parents=True)
    (tmp_path / "landed" / "sub" / "a.tsv").write_bytes(b"x\n")
    relative = os.path.relpath(tmp_path / "landed")
    rows = [(r.source_file, r.value) for r in read_report_lines(spark, relative).collect()]
    assert rows == [("sub/a.tsv", "x")]


def test_written_results_read_back_unchanged(spark, tmp_path):
    """A carriage return inside or at the end of a shape stays (made up)."""
    counts = spark.createDataFrame([("di\rsk", 3), ("egg\r", 2), ("", 1)], "shape string, report_count bigint")
    jobs.write_layout(counts, str(tmp_path / "top"), jobs.TOP_LAYOUT)
    back = jobs.parse_top_lines(read_text_lines(spark, str(tmp_path / "top")))
    assert rows_of(back) == rows_of(counts.select("report_count", "shape"))


def test_an_existing_output_folder_leaves_nothing_behind(spark, tmp_path):
    lines = spark.createDataFrame([("1\t2\t T, CA\tdisk\t\tx",)], "value string")
    (tmp_path / "top").mkdir()
    with pytest.raises(FileExistsError):
        jobs.run_top_shapes(lines, str(tmp_path / "top"), str(tmp_path / "counts"))
    assert not (tmp_path / "counts").exists()


def test_saved_counts_folder_is_ranked(spark, tmp_path):
    values = [f"1\t2\t T, CA\ts{i % n}\t\tx" for n in (3, 15) for i in range(40)]
    lines = spark.createDataFrame([(v,) for v in values], "value string")
    top = jobs.run_top_shapes(lines, str(tmp_path / "top"), str(tmp_path / "counts"))
    ranked = jobs.run_rank_saved_folder(spark, str(tmp_path / "counts"), str(tmp_path / "ranked"))
    assert rows_of(ranked) == rows_of(top) and ranked.count() == 10


def test_rank_saved_from_the_command_line(spark, tmp_path):
    import pathlib
    import subprocess
    import sys

    run = "runs/r9/shapecount/intermediate/output"
    # made-up saved count lines
    rows = [(run, "part-00000", i, dt.datetime(2006, 1, 1), v)
            for i, v in enumerate(["a\t5", "b\t9", "c\t1"], start=1)]
    saved = str(tmp_path / "saved")
    spark.createDataFrame(rows, "output_dir string, part_file string, line_no bigint, "
                                "written_at timestamp, value string").write.parquet(saved)
    out = tmp_path / "ranked"
    repo = pathlib.Path(__file__).resolve().parents[1]
    done = subprocess.run(
        [sys.executable, "-m", "sightline.plans.jobs", "rank-saved", "--saved", saved,
         "--output", str(out), "--k", "2"],
        cwd=repo, capture_output=True, timeout=600,
        env={**os.environ, "PYSPARK_SUBMIT_ARGS": "--master local[2] pyspark-shell"},
    )
    assert done.returncode == 0, done.stderr[-2000:]
    written = [p for p in glob.glob(str(out / "output_dir=*" / "part-*")) if os.path.getsize(p)]
    assert b"".join(open(p, "rb").read() for p in sorted(written)) == b"9\tb\n5\ta\n"
