"""Vectors compressed to one byte for each of their parts (product quantisation).

Every part position has a codebook, refined over some rounds: each part takes its nearest entry, then
entries move to the mean of their parts.  Most parts keep their entry from one round to the next, and
distance bounds tell which: each part carries its closest entries with lower bounds of their distances,
in order, and one outer bound for all entries not listed.  When entries move, bounds shrink by as much;
only entries whose bound no longer excludes them are compared exactly, in integers.  How many entries
are listed adapts to how many the last round needed.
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
from scoutbook.sources.store import new_run_folder
from scoutbook.sources.tables import _fs

#: Entries listed for each part at first, and the share of parts that may need more than the adapted list.
LISTED, UNLISTED_SHARE = 6, 0.02
#: Outer bound where every entry is listed.
FAR = 1 << 30


def root(squares: np.ndarray) -> np.ndarray:
    """Whole part of the square root, exact for 64-bit integers."""
    r = np.sqrt(squares).astype(np.int64)
    return r - (r * r > squares)


def listed_entries(x: np.ndarray, book: np.ndarray, count: int):
    """The closest entries of each row of x from scratch, as follow_entries returns them."""
    squares = (x * x).sum(1)[:, None] - 2 * (x @ book.T) + (book * book).sum(1)
    near = np.argsort(squares, axis=1, kind="stable")
    low = root(np.take_along_axis(squares, near, 1))
    outer = low[:, count] if count < len(book) else np.full(len(x), FAR)
    return near[:, :count], low[:, :count], outer, np.take_along_axis(squares, near[:, :1], 1)[:, 0]


def follow_entries(x: np.ndarray, book: np.ndarray, moved: np.ndarray, near: np.ndarray, low: np.ndarray, outer: np.ndarray):
    """Closest entries after each entry moved by at most `moved`: (near, low, outer, squared distance, entries needed).

    near: listed entries of each row of x, the nearest first; low: lower bounds of their distances;
    outer: lower bound for all other entries.
    """
    own = ((x - book[near[:, 0]]) ** 2).sum(1)
    low, outer = np.maximum(low - moved[near], 0), np.maximum(outer - moved.max(), 0)
    low[:, 0] = root(own)
    doubt = low * low <= own[:, None]
    doubt[:, 0] = False
    needed = near.shape[1] - np.argmax(np.c_[doubt[:, :0:-1], np.ones(len(x), bool)], axis=1)
    lost = outer * outer <= own
    row, column = np.nonzero(doubt & ~lost[:, None])
    exact = np.full(low.shape, np.iinfo(np.int64).max)
    exact[:, 0] = own
    exact[row, column] = ((x[row] - book[near[row, column]]) ** 2).sum(1)
    low[row, column] = root(exact[row, column])
    own = exact.min(1)
    best = np.where(exact == own[:, None], near, len(book)).min(1)  # of equally near entries, the first
    order = np.argsort(np.where(near == best[:, None], -1, low), axis=1, kind="stable")
    near, low = np.take_along_axis(near, order, 1), np.take_along_axis(low, order, 1)
    if lost.any():
        near[lost], low[lost], outer[lost], own[lost] = listed_entries(x[lost], book, near.shape[1])
        needed[lost] = len(book)
    return near, low, outer, own, needed


def assign_parts(state: DataFrame, books: np.ndarray, moved: np.ndarray | None, count: int) -> DataFrame:
    """state with every part's closest entries in books, after the entries moved; from scratch if moved is None."""
    places, entries, width = books.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            x = vectors.matrix(batch["x"], n)
            found = []
            if moved is not None:
                lists = [vectors.matrix(batch[c], n).reshape(n, places, -1) for c in ("near", "low", "outer")]
            for p in range(places):
                part = x[:, p * width:(p + 1) * width]
                if moved is None:
                    found.append((*listed_entries(part, books[p], count), np.full(n, count)))
                    continue
                near, low, outer = (values[:, p] for values in lists)
                outer = np.minimum(outer[:, 0], low[:, count:].min(1, initial=FAR))
                found.append(follow_entries(part, books[p], moved[p], near[:, :count], low[:, :count], outer))
            near, low, outer, squares, needed = (np.stack(part, axis=1) for part in zip(*found))
            codes = pa.Array.from_buffers(pa.binary(places), n, [None, pa.py_buffer(near[:, :, 0].astype(np.uint8).tobytes())])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["x"], vectors.lists(near.reshape(n, -1), pa.int8()),
                 vectors.lists(low.reshape(n, -1), pa.int32()), vectors.lists(outer, pa.int32()),
                 vectors.lists(needed, pa.int8()), codes.cast(pa.binary()),
                 pa.array(squares.sum(1), pa.int64())],
                names=["row", "x", "near", "low", "outer", "needed", "code", "error"])

    schema = T.StructType([state.schema["row"], *T.StructType.fromDDL(
        "x array<int>, near array<tinyint>, low array<int>, outer array<int>, needed array<tinyint>, code binary, error long").fields])
    return state.mapInArrow(assign, schema)


def compress(table: DataFrame, keep: list[str], vector: str = "embedding", dims: int = 64, parts: int = 8,
             entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks as an array (part, entry, component).

    table: vec_id, the vector column and the columns to keep; the result has these, `code` (a byte for
    each part, in order) and `error` (squared distance to the entries, in units of 1/scale).  Vectors
    that are null, hold null or non-finite components or have another length than dims are left out.
    Codebooks start as the parts of the vectors with the smallest vec_id; fewer vectors than entries give
    smaller codebooks.  Rows that repeat are coded each; an empty table gives no rows and empty codebooks.
    """
    state = (table.where(vectors.usable(F.col(vector), dims))
             .select(F.struct("vec_id", *keep).alias("row"), vectors.scaled(F.col(vector), scale).alias("x")))
    first = state.orderBy(F.col("row.vec_id").asc_nulls_last(), "x").limit(entries).select("x").collect()
    books = np.array([r["x"] for r in first], np.int64).reshape(len(first), parts, dims // parts).transpose(1, 0, 2)
    if not first:
        return state.select("row.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), books
    shape = (parts, len(first), dims // parts + 1)

    def sums(batch: pa.RecordBatch) -> np.ndarray:
        if not len(batch):
            return np.zeros(shape, np.int64)
        x = vectors.matrix(batch["x"], len(batch)).reshape(len(batch), parts, -1)
        codes = np.frombuffer(b"".join(batch["code"].to_pylist()), np.uint8).reshape(-1, parts)
        return np.stack([vectors.group_sums(x[:, p], codes[:, p], len(first)) for p in range(parts)])

    moved, count = None, min(LISTED, len(first))
    spark, folder = table.sparkSession, new_run_folder(table.sparkSession, "vector-codes")
    for k in range(rounds):
        found = assign_parts(state, books, moved, count)
        found.write.parquet(f"{folder}/{k}")
        state = spark.read.schema(found.schema).parquet(f"{folder}/{k}")
        if k:  # nothing reads the round before any more
            path, files = _fs(spark, f"{folder}/{k - 1}")
            files.delete(path, True)
        if moved is not None:
            count = list_length(state, count)
        before, books = books, vectors.centres(vectors.total(state.select("x", "code"), sums, shape), books)
        squares = ((books - before) ** 2).sum(2)
        moved = root(squares)
        moved += moved * moved < squares
    return materialise(assign_parts(state, books, moved, count).select("row.*", "code", "error"), "vector-codes"), books


def list_length(state: DataFrame, most: int) -> int:
    """Entries to list next: as few as were enough for nearly all parts in the last round."""
    needed = dict(state.select(F.explode("needed").alias("n")).groupBy("n").count().collect())
    allowed = UNLISTED_SHARE * sum(needed.values())
    return next((n for n in range(2, most) if sum(c for k, c in needed.items() if k > n) <= allowed), most)
