"""Day and month boundaries are UTC whatever the session time zone."""

from __future__ import annotations

import os

from sightline.plans import reports
from tests.conftest import rows_of


def test_late_files_do_not_depend_on_the_session_time_zone(spark, sf001):
    utc = rows_of(reports.late_landed_files(spark, sf001))
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        shifted = rows_of(reports.late_landed_files(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == utc


def test_store_months_do_not_depend_on_the_session_time_zone(spark, sf0001, tmp_path):
    from sightline.plans import ingest

    lines = spark.read.parquet(os.path.join(sf0001, "report_lines.parquet"))
    utc = ingest.ReportStore(spark, str(tmp_path / "utc"))
    ingest.clean_reports_into(utc, lines)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = ingest.ReportStore(spark, str(tmp_path / "other"))
        ingest.clean_reports_into(other, lines)
        months = sorted(r[0] for r in spark.read.parquet(str(tmp_path / "other" / "reports"))
                        .select("received_month").distinct().collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    expected = sorted(r[0] for r in spark.read.parquet(str(tmp_path / "utc" / "reports"))
                      .select("received_month").distinct().collect())
    assert months == expected
    assert rows_of(utc.reports()) == rows_of(other.reports())
