"""Byte offsets of lines in landed files, their ingest, and both reports in one run."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from sightline.operators.counting import audit_record_counts
from sightline.plans.ingest import ReportStore, ingest_landed_files
from sightline.plans.jobs import read_text_reports, run_text_reports
from sightline.sources.text import read_positioned_lines

# Made-up files with all line ends, a byte order mark, bytes that are no UTF-8, no last line end.
FILES = {
    "a.tsv": "one\ntwo\r\nthree\rfour\n\n\r\n\r\rfive é\r\r\nsix".encode() * 40,
    "b c+%41.tsv": b"\xef\xbb\xbffirst\r\nsecond\n" + b"x" * 5000 + b"\nlast\n",
    "d/e.tsv": b"caf\xe9\r\nlatin\n",
    "empty.tsv": b"",
}


def write(folder, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)


def by_hand() -> set[tuple]:
    out = set()
    for name, content in FILES.items():
        start = 3 if content.startswith(b"\xef\xbb\xbf") else 0
        for match in re.finditer(rb"([^\r\n]*)(\r\n|\n|\r|\Z)", content[start:]):
            if match.group():
                out.add((name, start + match.start(), match.group(1)))
    return out


@pytest.mark.parametrize("piece", ["64", "1000", "128m"])
def test_offsets_do_not_depend_on_how_files_are_read(spark, tmp_path, piece):
    write(tmp_path, FILES)
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        rows = read_positioned_lines(spark, str(tmp_path)).withColumn("value", F.col("value").cast("binary")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(rows) == len(by_hand())
    assert {(r.source_file, r.line_offset, bytes(r.value)) for r in rows} == by_hand()


def test_only_new_files_are_ingested(spark, tmp_path):
    report = b"20040101\t20040102\t Reno, NV\tdisk\t1 min\tseen"
    write(tmp_path / "in", {"a.tsv": report + b"\r\nbad\r\n" + report + b"\n"})
    store = ReportStore(spark, str(tmp_path / "store"))
    counts = ingest_landed_files(store, str(tmp_path / "in"))
    assert (counts["lines_read"], counts["new_reports"], counts["new_quarantined"]) == (3, 2, 1)
    assert ingest_landed_files(store, str(tmp_path / "in")) is None
    write(tmp_path / "in", {"old=1/b %41.tsv": report})
    os.utime(tmp_path / "in/old=1/b %41.tsv", (1e9, 1e9))  # a file that lands with an early date is taken too
    assert ingest_landed_files(store, str(tmp_path / "in"))["new_reports"] == 1
    assert {(r.source_file, r.line_offset) for r in store.reports().collect()} == {
        ("a.tsv", 0), ("a.tsv", len(report) + 7), ("old=1/b %41.tsv", 0)}
    assert [(r.line_offset, r.raw) for r in store.quarantine().collect()] == [(len(report) + 2, "bad")]


def test_both_reports_with_the_counts_of_the_run(spark, tmp_path):
    lines = [f"x\t{d}\t Reno, {s}\t{shape}\t\t" for d in ("20040102", "995", "") for s in ("NV", "DC") for shape in ("", "a", "b ")]
    lines += [f"x\t20040102\tnowhere\tshape{i}\t\t" for i in range(40)] + ["bad", ""]
    write(tmp_path / "in", {"a.tsv": "\n".join(lines).encode(), "b.tsv": "\r\n".join(lines).encode()})
    codes, out = spark.createDataFrame([("NV",)], "code string"), str(tmp_path / "out")
    counts = run_text_reports(spark, str(tmp_path / "in"), codes, out)
    table = spark.createDataFrame([(v,) for v in lines * 2], "value string")
    audit = audit_record_counts(table, codes).first()
    assert counts == {name: audit[name] for name in ("parsed", "keyed", "distinct_shapes")}
    written = {}
    for row in sorted(read_text_reports(spark, out).collect()):
        written.setdefault(row.layout, []).append(row.line)
        assert row.line_no == len(written[row.layout])
    assert written["state_years"] == ["NV 2004\t6", "NV none\t6"]
    assert written["top"][:3] == ["12\ta", "12\tb", "12\tnone"] and len(written["top"]) == 10
    assert written["shapes"] == sorted(written["shapes"]) and len(written["shapes"]) == 43
    with pytest.raises(FileExistsError):
        run_text_reports(spark, str(tmp_path / "in"), codes, out)
