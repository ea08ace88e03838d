"""Bounded-memory estimates and samples against exact answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from sightline.plans import reports


def test_approx_top_shapes_within_bounds(spark, sf001):
    exact = {r.shape: r.report_count for r in reports.count_by_shape(spark, sf001).collect()}
    n = sum(exact.values())
    tenth = sorted(exact.values(), reverse=True)[9]
    est = {r.shape: r.est_count for r in reports.approx_top_shapes(spark, sf001).collect()}
    assert len(est) <= 10
    for shape, value in est.items():
        assert abs(value - exact[shape]) <= 0.001 * n
    for shape, count in exact.items():
        if count > tenth + 0.002 * n:
            assert shape in est


def test_approx_distinct_locations_within_two_percent(spark, sf001):
    got = reports.approx_distinct_locations(spark, sf001).first()
    parsed = reports.with_state(spark, sf001)
    codes = spark.read.parquet(os.path.join(sf001, "us_states.parquet")).where("kind = 'state'")
    exact_all = parsed.select("location").distinct().count()
    exact_us = parsed.join(codes, parsed.state == codes.code, "left_semi").select("location").distinct().count()
    assert abs(got.locations - exact_all) <= 0.02 * exact_all
    assert abs(got.us_locations - exact_us) <= 0.02 * exact_us


def test_lag_quantiles_rank_error(spark, sf001):
    summary = {r.state: r for r in reports.reporting_lag_summary(spark, sf001).collect()}
    quantiles = reports.approx_reporting_lag_quantiles(spark, sf001).collect()
    assert {r.state for r in quantiles} == set(summary)
    lags = {}
    from sightline.operators.analytics import with_lag_days
    from sightline.plans.reports import _us_reports

    for r in with_lag_days(_us_reports(spark, sf001)).where(F.col("lag_days").isNotNull()).collect():
        lags.setdefault(r.state, []).append(r.lag_days)
    for row in quantiles:
        values = sorted(lags[row.state])
        assert row.n == len(values) == summary[row.state].reports
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low = sum(v < got for v in values)
            high = sum(v <= got for v in values)
            target = q * len(values)
            assert low - 0.01 * len(values) - 1 <= target <= high + 0.01 * len(values) + 1


def test_sample_laws(spark, sf001):
    sample = reports.sample_reports_by_state(spark, sf001)
    rows = sample.collect()
    counted = reports._counted(spark, sf001).select("source_file", "line_offset", "state", "raw").distinct()
    sizes = {r.state: r["count"] for r in counted.groupBy("state").count().collect()}
    got = {}
    for r in rows:
        got.setdefault(r.state, []).append((r.source_file, r.line_offset))
    assert set(got) == set(sizes)
    for state, positions in got.items():
        assert len(positions) == min(100, sizes[state])
        assert len(set(positions)) == len(positions)
    members = {(r.source_file, r.line_offset, r.state, r.raw) for r in counted.collect()}
    assert all((r.source_file, r.line_offset, r.state, r.value) in members for r in rows)
    again = sorted(tuple(r) for r in reports.sample_reports_by_state(spark, sf001).collect())
    assert again == sorted(tuple(r) for r in rows)
    other = sorted(tuple(r) for r in reports.sample_reports_by_state(spark, sf001, seed=7).collect())
    assert other != again


def test_approx_top_shapes_bounds_with_many_rare_shapes(spark):
    from sightline.operators.approximate import approx_top_shapes

    # 16 frequent shapes whose counts double (1, 2, 4, ... 32768) plus
    # 150,000 shapes seen once: far more distinct shapes than the sketch
    # tracks.
    heavy = spark.range(0, 65535).select(
        F.format_string("shape%02d", F.floor(F.log2(F.col("id") + 1)).cast("int")).alias("shape")
    )
    rare = spark.range(0, 150000).select(F.format_string("rare%06d", "id").alias("shape"))
    reports = heavy.unionByName(rare).repartition(8)
    n = 65535 + 150000
    exact = {r.shape: r["count"] for r in reports.groupBy("shape").count().collect()}
    tenth = sorted(exact.values(), reverse=True)[9]
    est = {r.shape: r.est_count for r in approx_top_shapes(reports).collect()}
    assert len(est) <= 10
    for shape, value in est.items():
        assert abs(value - exact[shape]) <= 0.001 * n
    for shape, count in exact.items():
        if count > tenth + 0.002 * n:
            assert shape in est
    assert sum(1 for c in exact.values() if c > tenth + 0.002 * n) >= 5


def test_distinct_locations_within_two_percent_at_large_cardinality(spark):
    from sightline.operators.approximate import approx_distinct_locations

    # 300,000 distinct made-up locations, a third of them in a US state, each
    # written twice: well past the sketch's exact small-set mode.
    ids = spark.range(0, 300000)
    locations = ids.select(
        F.when(F.col("id") % 3 == 0, F.format_string(" Town%d, CA", "id"))
        .otherwise(F.format_string(" Town%d, ZZ", "id")).alias("location")
    )
    reports = locations.unionByName(locations).repartition(8)
    codes = spark.createDataFrame([("CA",)], "code string")
    got = approx_distinct_locations(reports, codes).first()
    assert abs(got.locations - 300000) <= 0.02 * 300000
    assert abs(got.us_locations - 100000) <= 0.02 * 100000
