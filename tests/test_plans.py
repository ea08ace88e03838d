"""The physical plans the queries compile to: pruned scans, map-side
aggregation, top-k without a global sort, and no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest

from sightline.plans import reports


def plan_of(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

CORE = [
    "parse_reports", "count_by_shape", "count_by_state_year", "audit_record_counts", "top_k_by_count",
    "state_year_report", "reject_invalid_records", "dedupe_report_lines", "resubmitted_reports",
    "file_quality_report", "description_word_counts", "state_year_top_shape", "approx_top_shapes",
    "sample_reports_by_state", "merge_saved_shape_counts", "top_locations",
    "late_landed_files", "duration_seconds_by_shape", "state_month_seasonality", "resubmission_delay",
    "approx_distinct_locations", "approx_reporting_lag_quantiles",
]


@pytest.mark.parametrize("name", CORE)
def test_no_python_evaluation(spark, sf0001, name):
    plan = plan_of(getattr(reports, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_top_k_is_take_ordered(spark, sf0001):
    plan = plan_of(reports.top_k_by_count(spark, sf0001))
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan


def test_shape_count_reads_only_the_line(spark, sf0001):
    df = reports.count_by_shape(spark, sf0001)
    plan = plan_of(df)
    assert "ReadSchema: struct<value:string>" in plan or "struct<value:string>" in plan


def test_state_codes_are_broadcast(spark, sf0001):
    plan = plan_of(reports.state_year_report(spark, sf0001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_sample_limits_rows_before_the_shuffle(spark, sf0001):
    from sightline.operators.sampling import sample_per_group

    positions = reports.filter_us_states(spark, sf0001).select("source_file", "line_offset", "state")
    plan = plan_of(sample_per_group(positions, "state", ["source_file", "line_offset"], 100, 42))
    assert "WindowGroupLimit" in plan
    # The stored sample is read, not computed again.
    assert "Window" not in plan_of(reports.sample_reports_by_state(spark, sf0001))


def test_broadcast_only_within_the_checked_bound(spark):
    from sightline.sources.tables import bounded_broadcast

    big = spark.range(0, 1000).withColumnRenamed("id", "k")
    small = spark.range(0, 10).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        within = plan_of(big.join(bounded_broadcast(small, 10), "k"))
        beyond = plan_of(big.join(bounded_broadcast(small, 9), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in within
    assert "BroadcastHashJoin" not in beyond and "SortMergeJoin" in beyond


def test_copies_merge_in_a_hash_aggregate(spark, sf0001):
    plan = plan_of(reports.dedupe_report_lines(spark, sf0001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def _exchanges(plan: str) -> int:
    import re

    return len(re.findall(r"^\(\d+\) Exchange", plan, re.M))


@pytest.mark.parametrize("name,expected", [
    ("count_by_shape", 1), ("state_year_report", 1), ("top_k_by_count", 1),
    ("parse_reports", 0), ("reject_invalid_records", 0), ("filter_us_states", 0),
])
def test_shuffle_count(spark, sf0001, name, expected):
    assert _exchanges(plan_of(getattr(reports, name)(spark, sf0001))) == expected
