"""Laws that tie the queries together, on the test tables and on generated
lines checked against a plain Python reading of the rules."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sightline.functions.fields import CONTROL_AND_SPACE
from sightline.operators import cleaning, counting
from sightline.plans import reports
from sightline.sources.tables import REPORT_LINES_SCHEMA


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("missing tables")
    return path


def test_counts_reconcile(spark, tables):
    audit = reports.audit_record_counts(spark, tables).first()
    assert audit.total_lines >= audit.parsed >= audit.keyed >= audit.in_us
    shapes = reports.count_by_shape(spark, tables).agg(F.sum("report_count")).first()[0]
    assert shapes == audit.parsed
    us = reports.state_year_report(spark, tables).agg(F.sum("report_count")).first()[0]
    assert us == audit.in_us
    rejects = {r.job: r["count"] for r in reports.reject_invalid_records(spark, tables)
               .groupBy("job").count().collect()}
    assert audit.total_lines == audit.parsed + rejects["shape"]
    assert audit.total_lines == audit.keyed + rejects["state_year"]
    rollup = {r.level: r for r in reports.state_year_rollup(spark, tables).where("level = 'all'").collect()}
    assert rollup["all"].report_count == audit.in_us
    copies = reports.dedupe_report_lines(spark, tables).agg(F.sum("copies")).first()[0]
    assert copies == audit.total_lines
    assert reports.audit_record_counts(spark, tables).first().distinct_shapes == \
        reports.count_by_shape(spark, tables).count()


def test_results_do_not_depend_on_partitioning(spark, tables):
    lines = spark.read.parquet(os.path.join(tables, "report_lines.parquet"))
    codes = spark.read.parquet(os.path.join(tables, "us_states.parquet")).where("kind = 'state'").select("code")

    def run(df):
        return (
            sorted(counting.state_year_report(df, codes).collect()),
            sorted(counting.top_shapes(df).collect()),
            counting.audit_record_counts(df, codes).first(),
        )

    assert run(lines.repartition(1)) == run(lines.repartition(13, "line_offset"))


# --- generated lines against a plain reading of the rules ------------------

# Pieces of made-up field text: digits, signs, commas, spaces, control
# characters, a full-width digit, a no-break space and a few words.
PIECES = list("0129+- ,xy\x01\x0b") + ["CA", "WA", "none", "R", "\uff11", "19960202", "\u00a0"]
FIELD = st.lists(st.sampled_from(PIECES), max_size=6).map("".join)


def python_parse(value):
    """The rules read literally, in plain Python."""
    if value is None:
        return None
    parts = value.split("\t")
    if len(parts) != 6:
        return None

    def date(text):
        if re.fullmatch(r"[+-]?[0-9]+", text, flags=re.ASCII) and -(2**63) <= int(text) < 2**63:
            return int(text)
        return 0

    def text(t):
        return "none" if t == "" else t

    shape = "none" if parts[3] == "" else parts[3].strip(CONTROL_AND_SPACE)
    reported = date(parts[1])
    s = str(reported)
    year = "none" if s == "0" else (s[:4] if len(s) >= 4 else None)
    location = text(parts[2])
    state = None
    if re.search(r",[^,]", location):
        state = location.split(",")[1].strip(CONTROL_AND_SPACE)
    return (date(parts[0]), reported, location, shape, text(parts[4]), text(parts[5]), year, state)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.lists(FIELD, min_size=4, max_size=8).map("\t".join)),
                min_size=20, max_size=80))
def test_parsing_matches_a_plain_reading(spark, values):
    t0 = dt.datetime(2008, 1, 1)
    lines = spark.createDataFrame([("g", i, t0, v) for i, v in enumerate(values)], REPORT_LINES_SCHEMA)
    parsed = (
        cleaning.parse_reports(lines)
        .transform(cleaning.with_report_year)
        .transform(cleaning.with_state)
        .collect()
    )
    got = {r.line_offset: (r.sighted_at, r.reported_at, r.location, r.shape, r.duration,
                           r.description, r.year, r.state) for r in parsed}
    expected = {i: python_parse(v) for i, v in enumerate(values) if python_parse(v) is not None}
    assert got == expected


def test_state_year_matrix_cells_match_the_report(spark, tables):
    matrix = reports.state_year_matrix(spark, tables)
    years = [c for c in matrix.columns if c != "state"]
    assert years == sorted(years)
    counts = {(r.state, r.year): r.report_count for r in reports.state_year_report(spark, tables).collect()}
    assert set(years) == {y for _, y in counts}
    rows = matrix.collect()
    assert {r.state for r in rows} == {s for s, _ in counts}
    for row in rows:
        for year in years:
            assert row[year] == counts.get((row.state, year), 0)
