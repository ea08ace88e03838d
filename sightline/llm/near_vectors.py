"""All pairs of vectors with a cosine of 0.9 or more, by cover trees.

Vectors are scaled to length one, where a cosine bound is a distance bound.  A tree
covers its vectors by balls on nested levels, each level's radii being half those of
the level above.  Two trees are walked together.  A pair of balls too far apart for any
link is dropped, a pair so close that all its vectors link is counted whole, and any
other pair is opened until it is small, when the cosines themselves decide.

The topmost level is shared: a few centres divide all vectors into cells, and cells are
cut into blocks of bounded size.  Each pair of blocks that the cells' radii do not rule
out is one unit of work.  It returns a count per vector and enough links to keep its
linked vectors connected, never all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.components import connected_components, stored
from sightline.llm.vectors import CELL, Cells, is_finite, matrix, unit_rows
from sightline.sources.tables import table_path

COSINE = 0.9
# Vectors in a ball that is not opened further, and rows compared at a time.
LEAF = 256
ROWS = 512
# Keeps rounding from deciding for a whole ball what single cosines must decide.
SLACK = 1e-6


@dataclass
class Ball:
    """Vectors around a centre; ``children`` cover them with half the radius."""

    centre: np.ndarray
    rows: np.ndarray
    radius: float
    children: list[Ball] = field(default_factory=list)


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Distances between unit vectors, true to about 1e-8."""
    return np.sqrt(np.maximum(0, 2 - 2 * (points @ centre)))


def cover_tree(points: np.ndarray, rows: np.ndarray, first: int) -> Ball:
    """The tree over ``rows`` of ``points`` whose top ball is centred on row ``first``.

    A ball whose vectors lie too far apart to share smaller balls stays unopened.
    """
    own = points[rows]
    gap = _distances(own, points[first])
    ball = Ball(points[first], rows, float(gap.max()))
    if len(rows) <= LEAF or ball.radius <= SLACK:
        return ball
    # The centre stays a centre on the next level.
    centres, owner = [first], np.zeros(len(rows), int)
    while gap.max() > ball.radius / 2:
        if len(centres) > len(rows) // (LEAF // 4):
            return ball
        centres.append(int(rows[gap.argmax()]))
        new = _distances(own, points[centres[-1]])
        owner[new < gap] = len(centres) - 1
        gap = np.minimum(gap, new)
    ball.children = [cover_tree(points, rows[owner == i], c) for i, c in enumerate(centres)]
    return ball


def _spanning(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, column) that connect what the true cells of a matrix connect."""
    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    linked = linked[np.ix_(rows, columns)]
    # Each round hangs a not yet reached part on one row and the rows that it meets.
    out_r, out_c = [], []
    open_rows = np.ones(len(rows), bool)
    while open_rows.any():
        reached_r = np.zeros(len(rows), bool)
        reached_c = np.zeros(len(columns), bool)
        fresh = np.array([open_rows.argmax()])
        reached_r[fresh] = True
        while len(fresh):
            hit = linked[fresh] & ~reached_c
            new_c = np.flatnonzero(hit.any(0))
            out_r.append(rows[fresh[hit[:, new_c].argmax(0)]])
            out_c.append(columns[new_c])
            reached_c[new_c] = True
            hit = linked[:, new_c] & ~reached_r[:, None]
            fresh = np.flatnonzero(hit.any(1))
            if len(fresh):
                out_r.append(rows[fresh])
                out_c.append(columns[new_c[hit[fresh].argmax(1)]])
            reached_r[fresh] = True
        open_rows &= ~reached_r
    return np.concatenate([*out_r, np.empty(0, int)]), np.concatenate([*out_c, np.empty(0, int)])


def linked_pairs(x: np.ndarray, y: np.ndarray | None, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the unit vectors ``x`` and ``y``, or within ``x`` if ``y`` is None.

    Returns the number of links of each vector, those of ``x`` first, and two arrays of
    places in that order that together connect all linked vectors.
    """
    points = x if y is None else np.vstack([x, y])
    counts = np.zeros(len(points), np.int64)
    reach = np.sqrt(2 - 2 * cosine)
    a, b = [], []
    top = cover_tree(points, np.arange(len(x)), 0)
    todo = [(top, top if y is None else cover_tree(points, np.arange(len(x), len(points)), len(x)))]
    while todo:
        p, q = todo.pop()
        gap = float(np.linalg.norm(p.centre - q.centre))
        if gap - p.radius - q.radius > reach + SLACK:
            continue
        if gap + p.radius + q.radius < reach - SLACK:
            counts[p.rows] += len(q.rows) - (p is q)
            if p is not q:
                counts[q.rows] += len(p.rows)
                a.append(p.rows)
                b.append(np.full(len(p.rows), q.rows[0]))
            a.append(q.rows)
            b.append(np.full(len(q.rows), p.rows[0]))
            continue
        if p is q and p.children:
            todo += [(c, d) for i, c in enumerate(p.children) for d in p.children[i:]]
        elif p.children and (p.radius >= q.radius or not q.children):
            todo += [(c, q) for c in p.children]
        elif q.children:
            todo += [(p, c) for c in q.children]
        else:
            other = points[q.rows].T
            linked = np.vstack([points[p.rows[i:i + ROWS]] @ other >= cosine for i in range(0, len(p.rows), ROWS)])
            if p is q:
                np.fill_diagonal(linked, False)
            if linked.any():
                counts[p.rows] += linked.sum(1)
                if p is not q:
                    counts[q.rows] += linked.sum(0)
                r, c = _spanning(linked)
                a.append(p.rows[r])
                b.append(q.rows[c])
    none = np.empty(0, int)
    return counts, np.concatenate([none, *a]), np.concatenate([none, *b])


def _compare(cosine: float):
    """Work on one pair of blocks: rows (id, links, other), ``other`` null for a count."""

    def compare(key: tuple, pair: pa.Table) -> pa.Table:
        first, second, a, b = (k.as_py() for k in key)
        side = pair.column("side").to_numpy()
        pair = pair.take(np.argsort(side, kind="stable"))
        ids, points, left = pair.column("id").to_numpy(), unit_rows(matrix(pair.column("vector").combine_chunks())), int((side == 0).sum())
        if (first, a) == (second, b):
            counts, a, b = linked_pairs(points, None, cosine)
        elif 0 < left < len(ids):
            counts, a, b = linked_pairs(points[:left], points[left:], cosine)
        else:
            counts, a, b = np.zeros(len(ids), np.int64), np.empty(0, int), np.empty(0, int)
        some = np.flatnonzero(counts)
        apart = a != b
        edges = np.unique(np.stack([ids[a[apart]], ids[b[apart]]], axis=1), axis=0)
        return pa.table({
            "id": pa.array(np.concatenate([ids[some], edges[:, 0]]), pa.int64()),
            "links": pa.array(np.concatenate([counts[some], np.zeros(len(edges), np.int64)]), pa.int64()),
            "other": pa.array([None] * len(some) + edges[:, 1].tolist(), pa.int64()),
        })

    return compare


def near_vector_groups(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors within the cosine, ``component_id`` is the
    smallest vec_id reachable by links, and ``kept`` marks that vector.  Vectors that are
    null, empty or zero, or hold null or non-finite components, link with nothing.
    Shorter vectors are filled up with zeros.  vec_id must be unique and not null.
    """
    usable = vectors.where(is_finite("embedding") & F.exists("embedding", lambda x: x != 0)).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector")
    )
    cells_ = Cells(usable, unit_rows)
    celled = stored(usable.select("id", "vector", cells_.place("vector").alias("n")).select("id", "vector", "n.*"))
    # One row per cell, so at most as many as there are centres.
    cells = celled.groupBy("cell").agg(F.max("distance").alias("radius"), F.count("*").alias("size")).collect()
    centres = cells_.centres
    reach = np.sqrt(2 - 2 * cosine) + SLACK
    near = [
        (p.cell, q.cell, -(-p.size // CELL), -(-q.size // CELL)) for p in cells for q in cells
        if p.cell <= q.cell and np.linalg.norm(centres[p.cell] - centres[q.cell]) - p.radius - q.radius <= reach
    ]
    # Each cell is told its partners, the blocks it is cut into and those of its partner.
    sides = [(p, p, q, 0, n, m) for p, q, n, m in near] + [(q, p, q, 1, m, n) for p, q, n, m in near if p != q]
    plan = F.broadcast(vectors.sparkSession.createDataFrame(
        sides, "cell int, first int, second int, side int, own_blocks int, other_blocks int"
    ))
    dealt = (
        celled.drop("distance").join(plan, "cell")
        .withColumn("own", F.pmod(F.xxhash64("id"), "own_blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1)))
        # Within one cell a pair of blocks is looked at once, the smaller number first.
        .withColumn("side", F.when((F.col("first") == F.col("second")) & (F.col("own") > F.col("other")), 1).otherwise(F.col("side")))
        .withColumn("a", F.when(F.col("side") == 0, F.col("own")).otherwise(F.col("other")))
        .withColumn("b", F.when(F.col("side") == 0, F.col("other")).otherwise(F.col("own")))
    )
    found = stored(
        dealt.select("first", "second", "a", "b", "side", "id", "vector").groupBy("first", "second", "a", "b")
        .applyInArrow(_compare(cosine), "id long, links long, other long")
    )
    counts = found.where("links > 0").groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.where("other is not null").select(F.col("id").alias("a"), F.col("other").alias("b")))
    return (
        vectors.select("vec_id").join(counts.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group the near vectors of the embeddings table."""
    return near_vector_groups(spark.read.parquet(table_path(data_dir, "embeddings")))
