"""Vectors as exact integers, and sums over them.

Integer components make clustering reproducible: sums and distances do not depend on the order in
which executors add them up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components beyond this size count as this size, so that squared distances fit 64 bits.
LIMIT = 1 << 27
#: A group with more than one row in so many is joined by broadcast; there are at most so many such groups.
HOT_SHARE = 1000


def usable(vector: Column, dims: int) -> Column:
    """Whether a vector has exactly dims components, none of them null, NaN or infinite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == dims) & ~odd, F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component x, within LIMIT."""
    return F.transform(vector, lambda x: F.floor(
        F.greatest(F.lit(-float(LIMIT)), F.least(F.lit(float(LIMIT)), x.cast("double") * scale))).cast("int"))


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    """A list column whose lists are equally long, as a matrix of 64-bit integers or doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(rows, -1).astype(np.float64 if values.dtype.kind == "f" else np.int64)


def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A matrix as a list column of its rows."""
    ends = np.arange(len(values) + 1, dtype=np.int32) * np.int32(values.shape[1])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel(), kind))


def group_sums(rows: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """Sums of each group's rows, with the number of rows as the last column.

    A batch's sums stay below 2^53, so that doubles add them exactly.
    """
    sums = [np.bincount(group, rows[:, k], groups) for k in range(rows.shape[1])]
    return np.stack([*sums, np.bincount(group, minlength=groups)], axis=1).astype(np.int64)


def total(table: DataFrame, of_batch: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...],
          kind: type = np.int64) -> np.ndarray:
    """Sum of of_batch, an array of a fixed shape, over all of a table; only that sum reaches the driver."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, kind)
        for batch in batches:
            sums += of_batch(batch)
        at = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(sums.ravel()[at])], names=["at", "part"])

    result = np.zeros(int(np.prod(shape)), kind)
    for at, value in table.mapInArrow(add, f"at long, part {'long' if kind is np.int64 else 'double'}").groupBy("at").agg(F.sum("part")).collect():
        result[at] = value
    return result.reshape(shape)


def centres(sums: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Componentwise floor of the means in group_sums; a group without rows keeps its centre."""
    return np.where(sums[..., -1:] > 0, sums[..., :-1] // np.maximum(sums[..., -1:], 1), before)


def digest(values: np.ndarray) -> str:
    """SHA-256 of an array's numbers in decimal, joined by commas."""
    return hashlib.sha256(",".join(map(str, values.ravel().tolist())).encode()).hexdigest()


def with_group_total(table: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """table with the sum of value over the rows of the same group; nulls are one group.

    Read a table from storage here, since it is scanned more than once.  A group that holds a large
    share of the rows is joined by broadcast, so that its rows stay where they are; the number of such
    groups is bounded.  A sum beyond 64 bits is null.
    """
    totals = table.groupBy(F.col(group).alias("_group")).agg(F.try_sum(value).alias(name), F.count("*").alias("_rows"))
    rows = table.count()
    hot = totals.where(F.col("_rows") * HOT_SHARE > rows).drop("_rows")
    cold = totals.where(F.col("_rows") * HOT_SHARE <= rows).drop("_rows")
    same = F.col(group).eqNullSafe(F.col("_group"))
    few = table.join(F.broadcast(hot), same, "left_anti")
    return table.join(F.broadcast(hot), same).unionByName(few.join(cold, same)).drop("_group")
