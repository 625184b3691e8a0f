"""Groups of near-duplicate documents by Jaccard similarity of word shingles.

The join uses prefixes with several required matches.  All sets are sorted by one order, frequent
shingles last.  If two sets of similarity t share fewer than m of the first n - ceil(t n) + m
shingles of each, they cannot reach t; so a document may take a longer prefix and demand more
matches.  Each document picks the m with the least estimated cost, from shingle frequencies
counted over the whole corpus.

Work never grows with pairs of copies: documents with equal sets are one class, and documents
sharing prefix shingles meet in groups around one of them.  A group is compared in blocks by matrix
products inside tasks, which return only links that connect parts of it.  Blocks first meet the one
document their group is around, which links most near copies; then only documents that are still
apart from the group's largest part meet the other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutbook.llm.tables import materialise, maybe_in
from scoutbook.llm.word_hashes import mix, shingle_sets
from scoutbook.operators.graph import connected_components

#: Words in a shingle, and the least similarity of linked documents in percent.
WIDTH, PERCENT = 5, 75
#: Counters of the frequency sketch.
COUNTERS = 1 << 20
#: Every document demands a match for so many of its shingles at least; it may demand up to MOST_MATCHES.
SHINGLES_A_MATCH, MOST_MATCHES = 16, 32
#: Cost of verifying a pair against reading a posting.
VERIFY_COST = 4.0
#: Documents of a group compared at once are at most about twice this number, with about twice so many shingles.
BLOCK, BLOCK_SHINGLES = 192, 4_000_000
#: Shingle columns multiplied at once.
COLUMNS = 4096


def shingle_frequencies(documents: DataFrame, width: int = WIDTH) -> np.ndarray:
    """Frequency class of each counter: 0 for the background, then by powers of two above it.

    Every distinct shingle of every document is counted in one of COUNTERS slots, so the result
    has the same size for any corpus.  It only orders shingles; a wrong order costs time, not links.
    """
    piece = 4096

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, runs, _ in shingle_sets(batch.column(0), width):
                total += np.bincount((runs & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        yield from pieces(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[k * piece:(k + 1) * piece] += np.frombuffer(counts.as_buffer(), np.uint32)
        yield from pieces(total)

    def pieces(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        for k in range(COUNTERS // piece):
            counts = np.minimum(total[k * piece:(k + 1) * piece], 2**32 - 1).astype(np.uint32)
            if counts.any():
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([counts.tobytes()], pa.binary())],
                                                 names=["piece", "counts"])

    schema = "piece int, counts binary"
    sums = (documents.select("text").mapInArrow(count, schema).repartition(16, "piece")
            .mapInArrow(add, schema).collect())
    total = np.zeros(COUNTERS)
    for row in sums:
        total[row["piece"] * piece:(row["piece"] + 1) * piece] += np.frombuffer(row["counts"], np.uint32)
    usual = np.median(total)
    above = (total - usual) / (4 * np.sqrt(usual) + 4)
    return np.clip(np.floor(np.log2(np.maximum(above, 0.5))) + 1, 0, 62).astype(np.uint8)


def ordered(runs: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Shingle hashes with the frequency class as leading bits, so that rare ones sort first."""
    return (frequencies[(runs & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(58)) | (runs >> np.uint64(6))


def required(n: int | np.ndarray, percent: int) -> int | np.ndarray:
    """Fewest shingles that a set of n shares with any set similar to it."""
    return -(-percent * n // 100)


def choose_prefix(order: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The prefix of a sorted set and the matches it demands, by least estimated cost.

    The cost of m matches is the postings read for the prefix, and the candidates to verify: at
    most one for m postings.
    """
    n = len(order)
    need = int(required(n, percent))
    least = -(-n // SHINGLES_A_MATCH)
    m = np.arange(least, max(least, min(MOST_MATCHES, need)) + 1)
    postings = np.cumsum(np.exp2((order[:n - need + m[-1]] >> np.uint64(58)).astype(np.float64)))
    read = postings[n - need + m - 1]
    best = int(m[np.argmin(read + VERIFY_COST * read / m)])
    return order[:n - need + best], best


def near_duplicate_groups(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Rows (doc_id, n_shingles, component_id), one for each row of documents.

    documents: doc_id, text and any other columns, which are ignored.  Words are parted by white
    space, with A-Z as a-z.  Two documents link when their sets of distinct shingles have at least
    `percent` of their union in common; a text of fewer words is one shingle, one without words or
    a null text links with nothing.  component_id is the smallest doc_id reachable over links.  Rows
    that share a doc_id count as one document, which links by any of their texts; one without doc_id gets its copies' component or null.
    """
    documents = documents.select("doc_id", "text")
    frequencies = shingle_frequencies(documents, width)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for i, runs, bounds in shingle_sets(batch.column(1), width):
                sizes = np.diff(bounds)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                digests = []
                for seed in (1, 2):  # sums of scrambled hashes do not depend on order
                    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(runs ^ np.uint64(seed)))])
                    digests.append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
                order = ordered(runs, frequencies)
                order = order[np.lexsort((order, owner))]
                prefixes = [choose_prefix(order[a:b], percent)[0] if b > a else order[:0]
                            for a, b in zip(bounds[:-1], bounds[1:])]
                ends = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(i, len(sizes)), pa.array(sizes, pa.int64()), pa.array(digests[0]), pa.array(digests[1]),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*prefixes, order[:0]]).view(np.int64)))],
                    names=["doc_id", "n_shingles", "d1", "d2", "prefix"])

    sets = materialise(documents.mapInArrow(describe, "doc_id long, n_shingles long, d1 long, d2 long, prefix array<long>"),
                       "shingle-sets")
    same = ["n_shingles", "d1", "d2"]
    classes = (sets.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id")))
    firsts = (sets.where("n_shingles > 0").join(classes.hint("shuffle_hash"), same)
              .where(F.col("doc_id") == F.col("first_id")))
    postings = firsts.select("doc_id", F.explode("prefix").alias("shingle"))
    # Every shared prefix shingle names the smallest document that has it; its holders meet there.
    centres = (postings.groupBy("shingle").agg(F.min("doc_id").alias("centre"), F.max("doc_id").alias("last"))
               .where("centre < last").select("shingle", "centre"))
    meetings = materialise(postings.join(centres.hint("shuffle_hash"), "shingle").groupBy("centre", "doc_id")
                           .agg(F.count("*").alias("matches")), "shingle-groups")
    # A similar document has at least `percent` of this one's size, and so demands its share of the matches.
    least = F.ceil(F.col("n_shingles") * percent / (100 * SHINGLES_A_MATCH))
    able = (meetings.groupBy("doc_id").agg(F.sum("matches").alias("matches"))
            .join(sets.select("doc_id", "n_shingles"), "doc_id").where(F.col("matches") >= least)
            .groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")))
    members = meetings.join(able, "doc_id").select("centre", "doc_id", "n_shingles")
    # A doc_id with several texts connects the classes that these belong to.
    several = sets.where("n_shingles > 0").groupBy("doc_id").count().where("count > 1").select("doc_id")
    texts = sets.join(several, "doc_id", "left_semi").join(classes, same).select(F.col("doc_id").alias("src"), F.col("first_id").alias("dst"))
    links = group_links(documents, members, frequencies, width, percent).union(texts)
    labels = connected_components(links.select(F.col("src").alias("node")).union(links.select("dst")), links)
    named = (classes.join(labels.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select(*[F.col(c).alias(f"_{c}") for c in same], F.coalesce("label", "first_id").alias("component_id")))
    return (sets.select("doc_id", *same)
            .join(named, [F.col(c) == F.col(f"_{c}") for c in same], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def blocks_for(documents: Column, shingles: Column) -> Column:
    """Blocks into which so many documents with so many shingles are dealt."""
    return F.greatest(F.ceil(documents / BLOCK), F.ceil(shingles / BLOCK_SHINGLES)).cast("int")


def dealt_by(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), blocks).cast("int")


def group_links(documents: DataFrame, members: DataFrame, frequencies: np.ndarray, width: int, percent: int) -> DataFrame:
    """Links (src, dst) that connect all similar documents of every group (centre, doc_id, n_shingles).

    A group is dealt into blocks by a hash of the id.  Each block is compared with itself and the centre in
    a task of its own.  Of a group that is not one connected part then, the documents outside its largest
    part are compared with all others; a group of near copies is done after one reading.
    """
    members = materialise(members, "shingle-members")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates(["doc_id", "text"])
        a, b = linked(pa.array(group["text"], pa.large_string()), frequencies, width, percent)
        ids = group["doc_id"].to_numpy()
        return pd.DataFrame({"src": ids[a], "dst": ids[b]})

    def compare(dealt: DataFrame) -> DataFrame:
        """Links within every (centre, low, high) of dealt."""
        dealt = dealt.select("doc_id", "centre", "low", "high")
        wanted = dealt.select("doc_id").distinct()
        texts = (maybe_in(documents.where("doc_id is not null"), "doc_id", wanted)
                 .join(wanted.hint("shuffle_hash"), "doc_id", "left_semi"))
        placed = texts.join(dealt.hint("shuffle_hash"), "doc_id")
        return materialise(placed.groupBy("centre", "low", "high").applyInPandas(link, "src long, dst long")
                           .where("src <> dst").distinct(), "shingle-links")

    sizes = (members.groupBy("centre").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles")).where("n > 1")
             .select("centre", blocks_for(F.col("n"), F.col("shingles")).alias("blocks")))
    everywhere = F.when(F.col("doc_id") == F.col("centre"), F.sequence(F.lit(0), F.col("blocks") - 1))
    first = compare(members.join(sizes.hint("shuffle_hash"), "centre")
                    .withColumn("low", F.explode(F.coalesce(everywhere, F.array(dealt_by(F.col("blocks")))))).withColumn("high", F.col("low")))

    large = members.join(sizes.where("blocks > 1"), "centre", "left_semi")
    parts = connected_components(first.select(F.col("src").alias("node")).union(first.select("dst")), first)
    labelled = materialise(large.join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                           .withColumn("label", F.coalesce("label", "doc_id")), "shingle-parts")
    shares = labelled.groupBy("centre", "label").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    apart = (shares.groupBy("centre").agg(F.max(F.struct("n", "shingles", "label")).alias("main"), F.sum("n").alias("n"),
                                          F.sum("shingles").alias("shingles"))
             .where(F.col("n") > F.col("main.n"))
             .select("centre", F.col("main.label").alias("main"), blocks_for(F.col("main.n"), F.col("main.shingles")).alias("inner"),
                     blocks_for(F.col("n") - F.col("main.n"), F.col("shingles") - F.col("main.shingles")).alias("outer")))
    # Blocks 0 to outer - 1 hold the documents outside the largest part, and meet all blocks; the others meet only them.
    outside = F.col("label") != F.col("main")
    met = F.when(outside, F.col("inner") + F.col("outer")).otherwise(F.col("outer"))
    second = (labelled.join(apart.hint("shuffle_hash"), "centre")
              .withColumn("block", F.when(outside, dealt_by(F.col("outer"))).otherwise(F.col("outer") + dealt_by(F.col("inner"))))
              .withColumn("other", F.explode(F.sequence(F.lit(0), met - 1)))
              .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    return first.union(compare(second))


def linked(texts: pa.Array, frequencies: np.ndarray, width: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of texts and, beside each, another of the same connected part."""
    orders = []
    for _, runs, bounds in shingle_sets(texts, width):
        order = ordered(runs, frequencies)
        orders += [np.sort(order[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    sizes = np.array([len(o) for o in orders])
    prefixes, matches = zip(*[choose_prefix(o, percent) for o in orders])
    matches = np.array(matches)
    near = ((shared_counts(prefixes) >= np.minimum.outer(matches, matches))
            & (100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes)))
    np.fill_diagonal(near, False)
    chosen = np.flatnonzero(near.any(axis=1))
    if not len(chosen):
        return chosen, chosen
    common = shared_counts([orders[i] for i in chosen])
    sizes = sizes[chosen]
    link = near[np.ix_(chosen, chosen)] & (100 * common >= percent * (np.add.outer(sizes, sizes) - common))
    np.fill_diagonal(link, True)
    part = np.arange(len(chosen))
    while True:
        lower = np.where(link, part[None, :], len(part)).min(axis=1)
        lower = lower[lower]
        if (lower == part).all():
            break
        part = lower
    moved = np.flatnonzero(part != np.arange(len(part)))
    return chosen[moved], chosen[part[moved]]


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Number of elements that every two sets have in common, by products of 0/1 matrices."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], number[column[keep]]
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    total = np.zeros((len(sets), len(sets)), np.int64)
    for at in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [at, at + COLUMNS])
        m = np.zeros((len(sets), COLUMNS), np.float32)
        m[row[a:b], column[a:b] - at] = 1
        total += (m @ m.T).astype(np.int64)
    return total
