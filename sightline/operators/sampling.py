"""Uniform per-group samples without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(rows: DataFrame, group_col: str, key_cols: list[str], n: int,
                     seed: int = 42) -> DataFrame:
    """A uniformly random subset of min(n, size) rows of every group.

    Each row gets a pseudo-random 64-bit draw, a hash of the seed and its
    key, so a fixed seed repeats the sample on any partitioning.  The rows
    with the n smallest draws per group are kept.  Spark applies the
    ``row_number() <= n`` limit inside each task before the shuffle, so a
    group holding a third of all rows still ships at most n rows per task.
    """
    if n <= 0:
        raise ValueError("n must be positive")
    draw = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    order = Window.partitionBy(group_col).orderBy(draw, *key_cols)
    return (
        rows.withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") <= n)
        .drop("_n")
    )
