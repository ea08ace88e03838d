"""Bounded-memory estimates: heavy hitters, distinct counts and quantiles.

Each uses a mergeable sketch that Spark builds per task and merges after
the shuffle, so memory per task stays fixed however large the input or its
hottest key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.functions import fields as fx
from sightline.operators.analytics import with_lag_days

# Items the frequent-items sketch tracks.  Its count error shrinks in
# proportion to this size; at 10,000 it stays well under a thousandth of the
# rows, even with far more distinct shapes than tracked items.
TOP_K_ITEMS_TRACKED = 10000

# Size of the HyperLogLog sketches (2^16 buckets): relative standard error
# about 1.04 / 256, so 2% is about five standard errors.  The sketch is one
# compact binary buffer per task, whatever the input size.
DISTINCT_LG_K = 16

# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 1000


def approx_top_shapes(reports: DataFrame, k: int = 10) -> DataFrame:
    """Estimated k most reported shapes with a frequent-items sketch:
    shape, est_count.  Shapes are compared exactly."""
    sketch = reports.agg(
        F.call_function("approx_top_k", F.col("shape"), F.lit(k), F.lit(TOP_K_ITEMS_TRACKED)).alias("top")
    )
    return sketch.select(F.inline("top")).select(
        F.col("item").alias("shape"), F.col("count").cast("double").alias("est_count")
    )


def approx_distinct_locations(reports: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Estimated distinct locations overall and among rows whose state part
    is a US state, with HyperLogLog sketches: locations, us_locations.

    Each task builds two sketches, which merge in one small final step.
    """
    with_state = reports.select("location", fx.state_of("location").alias("state"))
    flagged = with_state.join(state_codes, with_state["state"] == state_codes["code"], "left")
    us_location = F.when(F.col("code").isNotNull(), F.col("location"))
    sketches = flagged.agg(
        F.hll_sketch_agg("location", DISTINCT_LG_K).alias("_all"),
        F.hll_sketch_agg(us_location, DISTINCT_LG_K).alias("_us"),
    )
    return sketches.select(
        F.hll_sketch_estimate("_all").cast("double").alias("locations"),
        F.coalesce(F.hll_sketch_estimate("_us"), F.lit(0)).cast("double").alias("us_locations"),
    )


def approx_reporting_lag_quantiles(us_reports: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the reporting lag per
    US state, with the exact number of lags: state, n, p50, p90, p99."""
    lagged = with_lag_days(us_reports).where(F.col("lag_days").isNotNull())
    q = F.percentile_approx("lag_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        lagged.groupBy("state")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "state", "n",
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )
