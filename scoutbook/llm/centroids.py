"""Centroid clustering of vectors with distances to a few pivots as a filter.

The pivots are corners of a simplex.  A vector's distances to them place it as the apex above that
simplex: coordinates along it, and an altitude.  Between two such apexes, the distance with both
altitudes on one side is a lower bound of the true one, with opposite sides an upper bound.  Each
vector's apex is computed once; in every round, only centroids whose lower bound is within the least
upper bound are compared exactly, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoutbook.llm import vectors
from scoutbook.llm.tables import materialise

#: Pivots at most; and the least altitude of a pivot above the others, as a share of the largest distance.
PIVOTS, LEAST_ALTITUDE = 12, 0.01
#: Room for rounding in bounds, as a share of the squared distances that they come from.
SLACK = 1e-9


class PivotSimplex:
    """Pivots chosen among some points, and the apexes of vectors above them."""

    def __init__(self, points: np.ndarray):
        """points: at least one row; the next pivot is always the point highest above the earlier ones."""
        chosen = [0]
        while True:
            self.pivots = points[chosen]
            edges = (self.pivots[1:] - self.pivots[0]).astype(float)
            self.lengths = (edges ** 2).sum(1)
            self.inverse = np.linalg.inv(np.linalg.cholesky(edges @ edges.T)) if len(edges) else np.zeros((0, 0))
            altitude = self.apexes(points)[:, -1]
            best = int(altitude.argmax())
            if len(chosen) == 1:
                largest = altitude[best]
            if len(chosen) == PIVOTS or altitude[best] <= LEAST_ALTITUDE * largest:
                return
            chosen.append(best)

    def apexes(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of each row of x along the simplex, and its altitude above it, from distances to the pivots."""
        squares = np.stack([((x - pivot) ** 2).sum(1) for pivot in self.pivots], axis=1).astype(float)
        along = (squares[:, :1] + self.lengths - squares[:, 1:]) / 2 @ self.inverse.T
        return np.c_[along, np.sqrt(np.maximum(squares[:, 0] - (along ** 2).sum(1), 0))]


def possible(apexes: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Whether each centroid (column) may be nearest to each vector (row), judged by their apexes."""
    own, other = (apexes ** 2).sum(1)[:, None], (centroids ** 2).sum(1)
    middle = own + other - 2 * apexes[:, :-1] @ centroids[:, :-1].T
    heights = 2 * np.outer(apexes[:, -1], centroids[:, -1])
    slack = SLACK * (own + other)
    return middle - heights - slack <= (middle + heights + slack).min(1, keepdims=True)


def nearest(x: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, corners: np.ndarray, measure: bool):
    """Nearest centroid of each row of x (of equally near ones, the first) and its squared distance.

    corners: the centroids' apexes.  Unless distances are to be measured, a row with one possible
    centroid is not compared.
    """
    maybe = possible(apexes, corners)
    row, column = np.nonzero(maybe if measure else maybe & (maybe.sum(1, keepdims=True) > 1))
    squares = np.where(maybe, np.iinfo(np.int64).max - 1, np.iinfo(np.int64).max)
    squares[row, column] = ((x[row] - centroids[column]) ** 2).sum(1)
    found = squares.argmin(1)
    return found, squares[np.arange(len(x)), found]


def cluster(table: DataFrame, keep: list[str], vector: str = "embedding", dims: int = 64, clusters: int = 16,
            rounds: int = 3, scale: int = 64, seed: str = "1") -> tuple[DataFrame, np.ndarray]:
    """The nearest centroid of every usable vector, and the centroids as rows of integers.

    table: vec_id, the vector column and the columns to keep; the result has these, `cluster` and
    `distance` (squared, in units of 1/scale).  Vectors that are null, hold null or non-finite components
    or have another length than dims are left out.  Centroids start at the vectors whose seeded vec_id has
    the smallest hash, one without vec_id last; fewer vectors give fewer centroids.  A centroid without
    vectors stays.  Rows that repeat count each; an empty table gives no rows and no centroids.
    """
    rows = (table.where(vectors.usable(F.col(vector), dims))
            .select(F.struct("vec_id", *keep).alias("row"), vectors.scaled(F.col(vector), scale).alias("x")))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("row.vec_id").cast("string")), 256)
    first = rows.orderBy(rank.asc_nulls_last(), "x").limit(clusters).select("x").collect()
    centroids = np.array([r["x"] for r in first], np.int64).reshape(len(first), dims)
    if not first:
        return rows.select("row.*", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    simplex = PivotSimplex(centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apexes = simplex.apexes(vectors.matrix(batch["x"], len(batch)))
                yield pa.RecordBatch.from_arrays([batch["row"], batch["x"], vectors.lists(apexes, pa.float64())],
                                                 names=["row", "x", "apex"])

    placed = materialise(rows.mapInArrow(place, T.StructType(
        [rows.schema["row"], *T.StructType.fromDDL("x array<int>, apex array<double>").fields])), "vector-apexes")

    def assigned(batch: pa.RecordBatch, measure: bool):
        x = vectors.matrix(batch["x"], len(batch))
        return x, *nearest(x, vectors.matrix(batch["apex"], len(batch)), centroids, corners, measure)

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        if not len(batch):
            return np.zeros((len(first), dims + 1), np.int64)
        x, found, _ = assigned(batch, measure=False)
        return vectors.group_sums(x, found, len(first))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, found, squares = assigned(batch, measure=True)
                yield pa.RecordBatch.from_arrays([batch["row"], pa.array(found, pa.int32()), pa.array(squares)],
                                                 names=["row", "cluster", "distance"])

    for _ in range(rounds):
        corners = simplex.apexes(centroids)
        centroids = vectors.centres(vectors.total(placed.select("x", "apex"), sums, (len(first), dims + 1)), centroids)
    corners = simplex.apexes(centroids)
    result = placed.mapInArrow(label, T.StructType(
        [rows.schema["row"], *T.StructType.fromDDL("cluster int, distance long").fields]))
    return materialise(result.select("row.*", "cluster", "distance"), "vector-clusters"), centroids
