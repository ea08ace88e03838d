"""Helpers shared by the vector operators: usable vectors, and cells of near ones."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Vectors in a cell on average, up to so many cells; their centres come from a sample.
CELL = 4096
MOST_CELLS = 256
CENTRE_SAMPLE = 4096


def is_finite(vector: Column | str) -> Column:
    """Whether a vector has components and all are finite numbers."""
    v = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(v) > 0) & ~bad, F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = values
    return out


def widen(x: np.ndarray, width: int) -> np.ndarray:
    return x if x.shape[1] == width else np.pad(x, ((0, 0), (0, width - x.shape[1])))


def unit_rows(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, first by their largest component lest squares overflow."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def spread_out(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows, each the farthest from those chosen before it."""
    if not len(points):
        return points
    chosen, gap = [0], np.linalg.norm(points - points[0], axis=1)
    while len(chosen) < min(count, len(points)) and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, np.linalg.norm(points - points[chosen[-1]], axis=1))
    return points[chosen]


class Cells:
    """A few centres that divide vectors (id, vector) into cells of near ones.

    The centres come from a bounded sample.  They only decide which vectors are compared
    with which first, never what is found.  ``prepare`` is applied to a matrix of vectors
    before distances are measured.
    """

    def __init__(self, vectors: DataFrame, prepare: Callable[[np.ndarray], np.ndarray]) -> None:
        count = min(MOST_CELLS, -(-vectors.count() // CELL))
        sample = vectors.orderBy(F.xxhash64("id"), "id").limit(CENTRE_SAMPLE).select("vector").toArrow()
        self.centres = spread_out(prepare(matrix(sample.column(0).combine_chunks())), count) if count else np.empty((0, 0))
        self._prepare = prepare

    def place(self, vector: Column | str) -> Column:
        """A struct of the nearest centre's ``cell`` number and the ``distance`` to it."""
        centres, prepare = self.centres, self._prepare

        @F.arrow_udf("cell int, distance double")
        def nearest(vectors: pa.Array) -> pa.Array:
            x = prepare(matrix(vectors))
            width = max(x.shape[1], centres.shape[1])
            x, c = widen(x, width), widen(centres, width)
            cell = ((c**2).sum(1) - 2 * x @ c.T).argmin(1)
            distance = np.linalg.norm(x - c[cell], axis=1)
            return pa.StructArray.from_arrays([pa.array(cell, pa.int32()), pa.array(distance)], ["cell", "distance"])

        return nearest(vector)
