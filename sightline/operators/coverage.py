"""Which bytes of the landed files their lines cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Lines are put in order within stretches of so many bytes, so that a large file is many tasks' work.
STRETCH_BYTES = 64 << 20


def landed_file_gaps(lines: DataFrame, stretch_bytes: int = STRETCH_BYTES) -> DataFrame:
    """Bytes that no line covers, for each landed file.

    A line covers its UTF-8 bytes and a line feed; copies of a position count once.  Returns
    source_file, lines, file_bytes (where the line that reaches furthest ends), missing_bytes,
    gaps (unbroken stretches of missing bytes) and first_gap (where the first begins, or null).
    """
    size = F.coalesce(F.octet_length("value"), F.lit(0)) + 1
    covered = (
        lines.groupBy("source_file", "line_offset").agg(F.max(F.col("line_offset") + size).alias("line_end"))
        .withColumn("stretch", F.floor(F.col("line_offset") / stretch_bytes))
    )
    # How far the lines of earlier stretches reach: one row per stretch is put in order.
    earlier = Window.partitionBy("source_file").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    reached = covered.groupBy("source_file", "stretch").agg(F.max("line_end").alias("reach")).select(
        "source_file", "stretch", F.coalesce(F.max("reach").over(earlier), F.lit(0)).alias("reached")
    )
    before = Window.partitionBy("source_file", "stretch").orderBy("line_offset").rowsBetween(Window.unboundedPreceding, -1)
    # Missing bytes end where a line begins beyond all that is covered before it.
    ends = covered.join(reached, ["source_file", "stretch"]).withColumn(
        "gap_start", F.greatest("reached", F.max("line_end").over(before))
    )
    gap = F.col("line_offset") > F.col("gap_start")
    return ends.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("line_end").alias("file_bytes"),
        F.sum(F.when(gap, F.col("line_offset") - F.col("gap_start")).otherwise(0)).alias("missing_bytes"),
        F.count_if(gap).alias("gaps"),
        F.min(F.when(gap, F.col("gap_start"))).alias("first_gap"),
    )
