"""Documents packed into sequences of fixed length with little padding.

Long documents are cut into full sequences and one rest.  Packing the rests is a cutting-stock
problem over the histogram of their lengths: a linear program over patterns (how many rests of each
length share a sequence), whose columns a knapsack program generates.  Only the histogram, which
has a fixed size, reaches the Spark driver; documents are ranked within their length and take the
places that the rounded patterns give to that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutbook.llm.tables import materialise
from scoutbook.llm.text_tokenizer import tokenizer_version, worker_tokenizer
from scoutbook.operators.sequence import sequence_number

#: Tokens by which lengths are told apart in patterns; a rest is padded to a multiple at most.
GRAIN = 16
#: Largest relative distance from the optimum at which column generation stops, and most columns tried.
GAP, MOST_COLUMNS = 0.005, 5000


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """Rows (doc_id, start, length, doc_tokens, ids): each document's tokens, cut every `length`.

    ids are little-endian unsigned 32-bit integers; a null text is empty and has only the end id.
    """
    version = tokenizer_version(tokenizer)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tokenizer(tokenizer, version)
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                rows = []
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist())):
                    ids += end
                    n = len(ids) // 4
                    rows += [(doc, at, min(length, n - at), n, ids[4 * at:4 * (at + length)]) for at in range(0, n, length)]
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                                                 names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return documents.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def best_pattern(worth: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Most valuable multiset of sizes that fits into room (unbounded knapsack): value and counts."""
    value, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(int(sizes[0]), room + 1):
        fit = int(np.searchsorted(sizes, r, side="right"))
        gains = value[r - sizes[:fit]] + worth[:fit]
        k = int(np.argmax(gains))
        if gains[k] > value[r - 1] + 1e-12:
            value[r], taken[r] = gains[k], k
        else:
            value[r] = value[r - 1]
    counts, r = np.zeros(len(sizes), np.int64), room
    while r > 0:
        if taken[r] < 0:
            r -= 1
        else:
            counts[taken[r]] += 1
            r -= int(sizes[taken[r]])
    return float(value[room]), counts


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns (counts by size, times used) that place exactly `demand` items of each ascending size."""
    n = len(sizes)
    if not n:
        return []
    basis = np.diag(room // sizes).astype(float)
    use = demand / np.diag(basis)
    for _ in range(MOST_COLUMNS):
        worth = np.linalg.solve(basis.T, np.ones(n))
        value, column = best_pattern(np.maximum(worth, 0), sizes, room)
        if value <= 1 + GAP:  # the optimum is at least use.sum() / value
            break
        change = np.linalg.solve(basis, column.astype(float))
        ratios = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratios))
        step = ratios[out]
        use = np.maximum(use - step * change, 0)
        use[out] = step
        basis[:, out] = column
    patterns, left = [], demand.copy()
    for k in np.argsort(-use):
        counts = np.rint(basis[:, k]).astype(np.int64)
        held = counts > 0
        times = int(min(np.floor(use[k] + 1e-6), (left[held] // counts[held]).min()))
        if times > 0:
            patterns.append((counts, times))
            left -= times * counts
    while left.any():  # what rounding left: largest first, repeated while the rest allows
        counts, free = np.zeros(n, np.int64), room
        for k in range(n - 1, -1, -1):
            counts[k] = min(int(left[k]), free // int(sizes[k]))
            free -= int(counts[k] * sizes[k])
        held = counts > 0
        times = int((left[held] // counts[held]).min())
        patterns.append((counts, times))
        left -= times * counts
    return patterns


def pack(pieces: DataFrame, length: int) -> DataFrame:
    """pieces with sequence_id and offset: their places in sequences of at most `length` tokens.

    pieces: doc_id, start, length and any other columns, which are kept (such as ids, for the packed
    tokens themselves).  Offsets run gapless from 0 in each sequence.  Rows that repeat are packed each;
    an empty table gives an empty one.
    """
    grain = max(1, min(GRAIN, length // 64))
    room = length // grain
    sized = pieces.withColumn("_size", F.least(F.ceil(F.col("length") / grain), F.lit(room)).cast("long"))
    ranked = materialise(sequence_number(sized, ["_size"], [F.desc("length"), F.col("doc_id"), F.col("start")], "_rank"),
                         "ranked-pieces")
    histogram = sorted(tuple(r) for r in ranked.groupBy("_size").count().collect())
    sizes, demand = (np.array([h[k] for h in histogram], np.int64) for k in (0, 1))
    patterns = cutting_patterns(sizes, demand, room)
    # For each size: up to which rank each pattern takes its items, how many a sequence, from which sequence.
    places: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    first = np.concatenate([[0], np.cumsum([times for _, times in patterns])]).astype(np.int64)
    for k, size in enumerate(sizes.tolist()):
        used = [p for p, (counts, _) in enumerate(patterns) if counts[k]]
        each = np.array([patterns[p][0][k] for p in used], np.int64)
        places[size] = np.cumsum(each * [patterns[p][1] for p in used]), each, first[used]

    @F.pandas_udf("long")
    def sequence_of(size: pd.Series, rank: pd.Series) -> pd.Series:
        sequence = np.zeros(len(size), np.int64)
        sizes, ranks = size.to_numpy(), rank.to_numpy() - 1
        for s in np.unique(sizes):
            ends, each, starts = places[int(s)]
            own = sizes == s
            p = np.searchsorted(ends, ranks[own], side="right")
            before = np.concatenate([[0], ends])[p]
            sequence[own] = starts[p] + (ranks[own] - before) // each[p]
        return pd.Series(sequence)

    inside = (Window.partitionBy("sequence_id").orderBy(F.desc("_size"), "_rank")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (ranked.withColumn("sequence_id", sequence_of("_size", "_rank"))
            .withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0))).drop("_size", "_rank"))
