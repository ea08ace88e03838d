"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.session import checkpoint_root, fresh_work_dir


# Rows of a small stored table that one task reads.
ROWS_PER_TASK = 100_000
# Stored rows of ids that are few enough to be sent to every task that joins them.
BROADCAST_ROWS = 500_000


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored_small(df: DataFrame) -> DataFrame:
    """Like ``stored``, for rows of a few numbers that are often few themselves.

    They are counted, then read by as few tasks as their number allows, and joins
    broadcast them if they are at most BROADCAST_ROWS.  They are written as a table: a
    checkpoint hands on what Spark has inferred about its columns, which grows from round
    to round in a loop until planning takes minutes.
    """
    folder = fresh_work_dir(df.sparkSession, "stored")
    df.write.parquet(folder)
    df = df.sparkSession.read.schema(df.schema).parquet(folder)
    rows = df.count()
    df = df.coalesce(rows // ROWS_PER_TASK + 1)
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that occurs in ``links`` (a, b).

    ``component`` is the smallest id that can be reached.  Each round hangs the
    neighbours of every id on the smallest of them (large star, then small star), so
    the number of rounds grows with the logarithm of the longest chain.  Each round
    is stored, and joins have one row per id on one side, so that adaptive execution
    can split an id with many links.
    """
    edges = stored_small(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = stored_small(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root")))
        hung = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        hung = stored_small(hung)
        roots = stored_small(hung.groupBy("a").agg(F.min("b").alias("root")))
        edges = stored_small(
            hung.join(roots, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
            .unionByName(roots.withColumnRenamed("root", "b")).distinct()
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    own = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(own)
