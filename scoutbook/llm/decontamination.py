"""Documents that contain benchmark passages, found by spaced-seed hashing.

A seed hashes only the words at the 1s of a fixed mask, so a changed word at a 0 does not disturb
it.  The two masks below leave at least one seed intact in any 13 words with up to two changed.
Documents and benchmark join on seed hashes, and the words around each hit are then compared place
by place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoutbook.llm.tables import filter_words, materialise
from scoutbook.llm.word_hashes import PUNCTUATION, hash_words, mix, text_slices

#: Typographic quotes, dashes, wide spaces and other characters beyond ASCII that are no part of a word.
OTHER_SIGNS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]+"
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
MASKS = ("1111101", "1011000111")
#: Words of a passage that are compared, and how many of them may differ.
WINDOW, CHANGED = 13, 2
#: Bits of the filter of benchmark seeds that every task holds (2 MB for any benchmark), and probes for each seed.
BITS, PROBES = 1 << 24, (0, 20, 40)


def mask_seeds(words: np.ndarray, rows: np.ndarray, masks: tuple[str, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask: hash of every window within one text, and the number of its first word."""
    for mask in masks:
        n = len(words) - len(mask) + 1
        if n <= 0:
            continue
        total = np.full(n, np.uint64(int(mask, 2) + (len(mask) << 32)))
        for k in (i for i, c in enumerate(mask) if c == "1"):
            total = mix(total + words[k:k + n])
        at = np.flatnonzero(rows[:n] == rows[len(mask) - 1:])
        yield total[at], at


def benchmark_seeds(items: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """Rows (seed, item, item_at) of the benchmark's own windows; items has item and words."""
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = np.array(words, np.int64).view(np.uint64)
                whole = "1" * len(words)
                for found, at in mask_seeds(words, np.zeros(len(words), np.int64), masks if len(words) >= WINDOW else (whole,)):
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array([item] * len(at), pa.int64()),
                                                      pa.array(at)], names=["seed", "item", "item_at"])

    return items.select("item", "words").where("size(words) > 0").mapInArrow(seeds, "seed long, item long, item_at long")


def spaced_words(text: Column) -> Column:
    """Text with blanks for signs beyond ASCII and around each character of scripts that put no spaces between words."""
    parted = F.regexp_replace(F.regexp_replace(text, OTHER_SIGNS, " "), UNSPACED, " $0 ")
    return F.when(F.octet_length(text) > F.char_length(text), parted).otherwise(text)


def split_words(table: DataFrame, key: str) -> DataFrame:
    """Rows (item, key, words): word hashes of each text, numbered by item."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, raw, offsets in text_slices(batch.column(1)):
                found, rows = hash_words(raw, offsets, PUNCTUATION)
                ends = np.searchsorted(rows, np.arange(j - i + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(i, j - i), pa.ListArray.from_arrays(pa.array(ends), pa.array(found.view(np.int64)))],
                    names=["key", "words"])

    return (table.select(F.col(key).cast("long"), spaced_words(F.col("text"))).mapInArrow(words, "key long, words array<long>")
            .withColumn("item", F.monotonically_increasing_id()))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows (doc_id, item_id, first_word, n_words, n_equal): benchmark passages found in documents.

    documents: doc_id, text; benchmark: item_id, text; other columns are ignored.  Words are runs of
    letters and digits, with A-Z as a-z; in scripts without spaces each character is one.  A document
    overlaps an item when 13 words in a row are equal but for at most two; a shorter item must occur
    whole.  The row tells the longest such stretch of the document.  Texts that are null or without
    words overlap nothing.
    """
    items = materialise(split_words(benchmark, "item_id"), "benchmark-words")
    lengths = [r[0] for r in items.where(f"size(words) between 1 and {WINDOW - 1}").select(F.size("words")).distinct().collect()]
    masks = (*MASKS, *("1" * n for n in sorted(lengths)))
    seeds = materialise(benchmark_seeds(items, MASKS), "benchmark-seeds")
    bits = np.zeros(BITS // 64, np.uint64)
    slots = [F.shiftrightunsigned("seed", k).bitwiseAND(F.lit(BITS - 1)) for k in PROBES]
    for row in filter_words(seeds, slots).collect():
        bits[row["word"]] = row["mask"] & (2**64 - 1)

    def regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, raw, offsets in text_slices(batch.column(1)):
                words, rows = hash_words(raw, offsets, PUNCTUATION)
                hashes, places = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
                for found, at in mask_seeds(words, rows, masks):
                    hit = np.ones(len(found), bool)
                    for k in PROBES:
                        slot = (found >> np.uint64(k)) & np.uint64(BITS - 1)
                        hit &= (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
                    hashes.append(found[hit])
                    places.append(at[hit])
                hashes, places = np.concatenate(hashes), np.concatenate(places)
                order = np.argsort(places, kind="stable")
                hashes, places = hashes[order], places[order]
                if not len(places):
                    continue
                starts = np.searchsorted(rows, np.arange(j - i + 1))
                # Hits whose surroundings touch form one region of one document.
                cut = np.flatnonzero((np.diff(places) > 2 * WINDOW) | (np.diff(rows[places]) > 0)) + 1
                out = {"doc_id": [], "start": [], "words": [], "seeds": [], "places": []}
                for a, b in zip([0, *cut], [*cut, len(places)]):
                    row = int(rows[places[a]])
                    low = max(int(starts[row]), int(places[a]) - WINDOW)
                    high = min(int(starts[row + 1]), int(places[b - 1]) + 2 * WINDOW)
                    out["doc_id"].append(batch.column(0)[i + row].as_py())
                    out["start"].append(low - int(starts[row]))
                    out["words"].append(words[low:high].view(np.int64))
                    out["seeds"].append(hashes[a:b].view(np.int64))
                    out["places"].append(places[a:b] - low)
                lists = pa.list_(pa.int64())
                yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                    [("doc_id", pa.int64()), ("start", pa.int64()), ("words", lists), ("seeds", lists), ("places", lists)]))

    found = materialise(documents.select("doc_id", spaced_words(F.col("text")).alias("text")).mapInArrow(
        regions, "doc_id long, start long, words array<long>, seeds array<long>, places array<long>")
        .withColumn("region", F.monotonically_increasing_id()), "benchmark-regions")
    hits = found.select("region", F.explode(F.arrays_zip("seeds", "places")).alias("hit"))
    pairs = (hits.select("region", F.col("hit.seeds").alias("seed"), F.col("hit.places").alias("at")).join(seeds, "seed")
             .select("region", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    aligned = (pairs.join(found.select("region", "doc_id", "start", "words"), "region")
               .join(items.select("item", F.col("key").alias("item_id"), F.col("words").alias("item_words")), "item"))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                stretch = longest_stretch(np.asarray(r.words), np.asarray(r.item_words), r.shift)
                if stretch:
                    out.append((r.doc_id, r.item_id, r.start + stretch[0], *stretch[1:]))
            frame = pd.DataFrame(out, columns=["doc_id", "item_id", "first_word", "n_words", "n_equal"])
            yield frame.astype("Int64")

    schema = "doc_id long, item_id long, first_word long, n_words long, n_equal long"
    best = F.max_by(F.struct("first_word", "n_words", "n_equal"), F.struct("n_equal", -F.col("first_word"))).alias("best")
    return (aligned.select("doc_id", "item_id", "start", "words", "item_words", "shift").mapInPandas(verify, schema)
            .groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*"))


def longest_stretch(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int] | None:
    """Longest run of matching windows when item word k lies at words[k + shift]: (first, length, equal words)."""
    low, high = max(0, shift), min(len(words), shift + len(item))
    window = min(WINDOW, len(item))
    if high - low < window:
        return None
    equal = words[low:high] == item[low - shift:high - shift]
    counts = np.concatenate([[0], np.cumsum(equal)])
    allowed = CHANGED if len(item) >= WINDOW else 0
    good = np.flatnonzero(counts[window:] - counts[:-window] >= window - allowed)
    if not len(good):
        return None
    runs = np.split(good, np.flatnonzero(np.diff(good) > window) + 1)
    a, b = max(((int(r[0]), int(r[-1]) + window) for r in runs), key=lambda r: r[1] - r[0])
    return low + a, b - a, int(counts[b] - counts[a])
