"""The k highest inner products of each query vector, exactly, by ball trees.

Vectors are divided into shards of near ones, and each shard into nested balls.  No
vector in a ball can have a higher product with a query than the ball's centre has plus
the radius times the query's length.  Balls are searched by this bound, the highest
first, and dropped as soon as it is below the query's k-th best product so far.

Every query first searches the shard where its own bound is highest.  The k-th score
found there goes with it to all other shards, which mostly need only a few balls.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.operators.components import stored
from sightline.llm.vectors import Cells, is_finite, matrix, widen
from sightline.sources.tables import table_path

BEST = 5
# Vectors in a ball that is not divided further.
LEAF = 256
# Queries and candidates that one task searches at a time.
QUERY_BLOCK = 2048
SHARD = 8192
# Sums of products below this are exact in floating point.
EXACT = 2.0**53
# Stands for the score of a place without a result.  Its negative is a number, too.
NO_SCORE = 1 - 2**63


@dataclass
class Ball:
    centre: np.ndarray
    radius: float
    rows: np.ndarray
    halves: tuple[Ball, ...] = ()


def ball_tree(points: np.ndarray, rows: np.ndarray) -> Ball:
    """Nested balls, each divided between two of its vectors that lie far apart."""
    own = points[rows]
    centre = own.mean(0)
    gap = np.linalg.norm(own - centre, axis=1)
    ball = Ball(centre, float(gap.max()), rows)
    if len(rows) > LEAF and ball.radius > 0:
        a = own[gap.argmax()]
        b = own[np.linalg.norm(own - a, axis=1).argmax()]
        nearer = own @ (a - b) > (a @ a - b @ b) / 2
        if 0 < nearer.sum() < len(rows):
            ball.halves = (ball_tree(points, rows[nearer]), ball_tree(points, rows[~nearer]))
    return ball


def search(
    queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """The k best (id, score) of each query among ``points``, other than itself.

    ``floor`` is a score that a result must reach.  Places without a result have the score
    NO_SCORE.  Ties go to the smaller id.
    """
    order = np.argsort(ids, kind="stable")
    points, ids = points[order], ids[order]
    score = np.full((len(queries), k), NO_SCORE)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    length = np.linalg.norm(queries, axis=1)
    floor = floor.astype(float)
    widest = np.abs(queries).max(initial=0) * np.abs(points).max(initial=0) * points.shape[1]
    whole = (queries, points) if widest < EXACT else (queries.astype(np.int64), points.astype(np.int64))
    # Rounding of the bound itself.
    slack = 1 + widest * 1e-12

    def bound(ball: Ball, which: np.ndarray) -> np.ndarray:
        return queries[which] @ ball.centre + length[which] * ball.radius + slack

    def visit(ball: Ball, which: np.ndarray, most: np.ndarray) -> None:
        which = which[most >= np.maximum(floor[which], score[which, -1])]
        if not len(which):
            return
        if ball.halves:
            bounds = [(bound(half, which), half) for half in ball.halves]
            for most, half in sorted(bounds, key=lambda b: -b[0].sum()):
                visit(half, which, most)
            return
        got = (whole[0][which] @ whole[1][ball.rows].T).astype(np.int64)
        got[query_ids[which][:, None] == ids[ball.rows]] = NO_SCORE
        all_scores = np.hstack([score[which], got])
        all_ids = np.hstack([found[which], np.broadcast_to(ids[ball.rows], got.shape)])
        # Only scores that reach the k-th best one are put in order.
        cut = -np.partition(-all_scores, k - 1, axis=1)[:, k - 1:k]
        row, column = np.nonzero(all_scores >= cut)
        scores, names = all_scores[row, column], all_ids[row, column]
        best = np.lexsort((names, -scores, row))
        row = row[best]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best, row, rank = best[rank < k], row[rank < k], rank[rank < k]
        score[which[row], rank], found[which[row], rank] = scores[best], names[best]

    if len(points) and len(queries):
        top = ball_tree(points, np.arange(len(points)))
        everyone = np.arange(len(queries))
        visit(top, everyone, bound(top, everyone))
    return found, score


def _searched(k: int):
    """Search one shard for one block of queries: rows (query_id, vec_id, score)."""

    def run(both: pa.Table) -> pa.Table:
        queries, shard = both.filter(pc.field("asks")), both.filter(~pc.field("asks"))
        q, x = (matrix(t.column("vector").combine_chunks()) for t in (queries, shard))
        width = max(q.shape[1], x.shape[1])
        ids = queries.column("id").to_numpy()
        found, score = search(
            widen(q, width), ids, queries.column("floor").to_numpy(), widen(x, width), shard.column("id").to_numpy(), k
        )
        row, rank = np.nonzero(score > NO_SCORE)
        return pa.table({"query_id": ids[row], "vec_id": found[row, rank], "score": score[row, rank]})

    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query.

    Both tables are (id, vector) with vectors of whole numbers and unique ids.  A query is
    not compared with the row of its own id.  A query with fewer than k candidates gets
    them all.  Shorter vectors are filled up with zeros.
    """
    cells = Cells(vectors, lambda x: x)
    placed = stored(vectors.select("id", "vector", cells.place("vector").alias("n")).select("id", "vector", "n.cell"))
    # One row per cell; large cells make several shards.
    sizes = {r.cell: r["count"] for r in placed.groupBy("cell").count().collect()}
    shards = [(cell, part) for cell, size in sorted(sizes.items()) for part in range(-(-size // SHARD))]
    if not shards:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    parts = F.create_map(*(F.lit(x) for c, n in sizes.items() for x in (c, -(-n // SHARD))))
    shard = F.struct(F.col("cell"), F.pmod(F.xxhash64("id"), parts[F.col("cell")]).cast("int").alias("part"))
    sharded = placed.select("id", "vector", shard.alias("shard"))
    asked = stored(queries.select("id", "vector", cells.place("vector").alias("n")).select(
        "id", "vector", F.struct(F.col("n.cell"), F.lit(0).alias("part")).alias("home")
    ))
    lowest = F.lit(NO_SCORE).cast("long")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block")

    def searched(asked: DataFrame) -> DataFrame:
        """Results of (id, vector, floor, shard): each block of queries meets its shard."""
        told = sharded.select(
            "id", "vector", lowest.alias("floor"), "shard", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
            F.lit(False).alias("asks"),
        )
        asking = asked.select("id", "vector", "floor", "shard", block, F.lit(True).alias("asks"))
        return asking.unionByName(told).groupBy("shard", "block").applyInArrow(
            _searched(k), "query_id long, vec_id long, score long"
        )

    by_rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = stored(searched(asked.select("id", "vector", lowest.alias("floor"), F.col("home").alias("shard"))))
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    others = F.array(*(F.struct(F.lit(c).alias("cell"), F.lit(p).alias("part")) for c, p in shards))
    rest = searched(
        asked.join(floors.withColumnRenamed("query_id", "id"), "id", "left")
        .select("id", "vector", F.coalesce("floor", lowest).alias("floor"), "home", F.explode(others).alias("shard"))
        .where("shard <> home")
    )
    return (
        first.unionByName(rest).withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def best_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector of the embeddings table.

    Components are first turned into whole numbers, floor(256 * x).  Vectors that are null
    or empty, or hold null or non-finite components, take no part.
    """
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).where(is_finite("embedding")).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"),
    )
    return top_products(vectors, vectors.where("id % 50 = 0"))
