"""Places of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sightline.operators.components import stored_small
from sightline.session import fresh_work_dir

# The lower bits of a monotonically increasing id count the rows of one partition.
ROW_BITS = 33


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with each one's ``place`` in its group, from 0, and the group's ``size``.

    Rows are sorted by range over all tasks, so that a group with most of the rows is many
    tasks' work.  A place follows from the rows in earlier partitions (one number for each
    partition) and from where the group begins.  ``group`` must not be null in any row;
    nulls in the columns of ``order`` come first.  Rows that are equal in them must be
    equal throughout, or which of them comes first is left open.
    """
    spark, keys = rows.sparkSession, [group, *order]
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id())
    folder = fresh_work_dir(spark, "sorted")
    ordered.write.parquet(folder)
    placed = spark.read.schema(ordered.schema).parquet(folder)
    part = F.shiftright("place", ROW_BITS)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    skipped = placed.groupBy(part.alias("part")).count().select(
        "part", (F.coalesce(F.sum("count").over(earlier), F.lit(0)) - F.shiftleft("part", ROW_BITS)).alias("skipped")
    )
    placed = placed.join(F.broadcast(skipped), part == F.col("part")).withColumn(
        "place", F.col("place") + F.col("skipped")
    ).drop("part", "skipped")
    groups = stored_small(placed.groupBy(group).agg(F.min("place").alias("first"), F.count("*").alias("size")))
    return placed.join(groups, group).withColumn("place", F.col("place") - F.col("first")).drop("first")
