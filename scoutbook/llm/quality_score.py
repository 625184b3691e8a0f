"""Document quality scores by regularised quadratic discriminant analysis.

Good and poor documents each get a normal distribution over transformed statistics of the text.  A
class's covariance is drawn towards that of all labelled documents, so that rare or nearly constant
statistics don't make it degenerate.  A score is the probability that the two log densities give, which
are Mahalanobis distances to the class means, measured with Cholesky factors kept from fitting.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoutbook.llm.tables import materialise
from scoutbook.llm.vectors import lists, matrix, total
from scoutbook.llm.word_hashes import WHITE_SPACE, combine, hash_words, text_slices

#: Bytes of each kind whose share of the text is a statistic.
KINDS = {"symbols": b"#*$%&|<>~^=+@_\\{}[]", "capitals": bytes(range(65, 91)), "digits": bytes(range(48, 58)),
         "ends": b".!?", "marks": b"!?,;:"}
#: Statistics of a text, in order.
STATISTICS = ["words", "word_length", *KINDS, "distinct_words", "repeated_runs", "doubled_words", "repeated_lines"]
#: Share from which differences of a share count by ratio; below, they count by amount.
SMALL_SHARE = 0.02
#: Documents are divided by a hash of their doc_id into so many parts; part 0 is never learned from.
PARTS = 5
#: Weight of the common covariance in that of each class, and variance added to every statistic.
SHRINKAGE, FLOOR = 0.4, 0.05


def repeats(values: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """How many values of each row equal an earlier one of the same row."""
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    return np.bincount(row[1:][(values[1:] == values[:-1]) & (row[1:] == row[:-1])], minlength=rows)


def statistics(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of STATISTICS, transformed, for runs of texts; a null text counts as empty."""
    for i, j, raw, offsets in text_slices(texts):
        n = j - i
        data, at = raw[int(offsets[0]):int(offsets[-1])], offsets.astype(np.int64) - int(offsets[0])

        def count(of: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(of[data])])
            return np.diff(sums[at])

        words, row = hash_words(raw, offsets, WHITE_SPACE)
        lines, line_row = hash_words(raw, offsets, np.arange(256) == 10)
        of_words, of_lines = np.bincount(row, minlength=n), np.bincount(line_row, minlength=n)
        runs = combine(words, 3) if len(words) > 2 else words[:0]
        whole = row[:len(runs)] == row[len(row) - len(runs):]
        doubled = row[1:][(words[1:] == words[:-1]) & (row[1:] == row[:-1])]
        some = np.maximum(of_words, 1)
        visible = count(~WHITE_SPACE)
        shares = [count(np.isin(np.arange(256), list(kind))) / np.maximum(visible, 1) for kind in KINDS.values()]
        shares += [repeats(runs[whole], row[:len(runs)][whole], n) / some, np.bincount(doubled, minlength=n) / some,
                   repeats(lines, line_row, n) / np.maximum(of_lines, 1)]
        distinct = np.log1p(of_words - repeats(words, row, n)) / np.log1p(some)  # falls slowly with length in prose
        logs = [np.log(SMALL_SHARE + s) for s in shares]
        yield np.stack([np.log1p(of_words), np.log1p(visible / some), *logs[:len(KINDS)], distinct, *logs[len(KINDS):]], axis=1)


def described(documents: DataFrame) -> DataFrame:
    """Rows (doc_id, statistics), one for each document."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], lists(np.concatenate(list(statistics(batch["text"]))), pa.float64())],
                    names=["doc_id", "statistics"])

    documents = documents.select("doc_id", "text")
    return documents.mapInArrow(measure, T.StructType(
        [documents.schema["doc_id"], *T.StructType.fromDDL("statistics array<double>").fields]))


class QuadraticDiscriminant:
    """Normal distributions of good and poor documents' statistics, from their sums alone."""

    def __init__(self, moments: np.ndarray):
        """moments: for labels 0 and 1, the sum over rows of the products of (1, statistics) with itself."""
        size = moments.shape[1] - 1
        classes = [(m[0, 0], m[0, 1:], m[1:, 1:]) for m in moments]
        count = sum(n for n, _, _ in classes)
        spread = [squares - np.outer(sums, sums) / max(n, 1) for n, sums, squares in classes]
        common = sum(spread) / max(count, 1) + FLOOR * np.eye(size)
        self.means, self.factors, self.constants = [], [], []
        for (n, sums, _), own in zip(classes, spread):
            covariance = (1 - SHRINKAGE) * (own + size * common) / (n + size) + SHRINKAGE * common
            factor = np.linalg.cholesky(covariance)
            self.means.append(sums / max(n, 1))
            self.factors.append(np.linalg.inv(factor))
            self.constants.append(np.log((n + 1) / (count + 2)) - np.log(np.diag(factor)).sum())
        self.known = min(n for n, _, _ in classes) > 0

    def good_probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; without examples of both labels, their smoothed shares."""
        if not self.known:
            return np.full(len(rows), 1 / (1 + np.exp(self.constants[0] - self.constants[1])))
        density = [c - (((rows - m) @ f.T) ** 2).sum(1) / 2 for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(described: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    """Model of the label column `quality` (0 or 1) of labels, from all described documents that have one."""
    shape = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        if not len(batch):
            return np.zeros(shape)
        rows = np.c_[np.ones(len(batch)), matrix(batch["statistics"], len(batch))]
        good = batch["good"].to_numpy(zero_copy_only=False)
        return np.stack([rows[good == k].T @ rows[good == k] for k in (0, 1)])

    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("good"))
    return QuadraticDiscriminant(total(described.join(known, "doc_id").select("statistics", "good"), moments, shape, float))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning; one without doc_id has no label to learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % PARTS == 0, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (doc_id, held_out, score), one for each document; score is the probability of good quality.

    documents: doc_id, text; labels: doc_id, quality (1 good, 0 poor, others unknown); other columns are
    ignored.  Only labels of documents that are not held out are learned from.  A null or empty text has
    no words and is scored as such; rows that repeat are scored each.
    """
    found = materialise(described(documents).withColumn("held_out", held_out(F.col("doc_id"))), "text-statistics")
    model = fit(found.where("not held_out"), labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                good = model.good_probability(matrix(batch["statistics"], len(batch)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(good)],
                                                 names=["doc_id", "held_out", "score"])

    return found.mapInArrow(score, T.StructType([found.schema["doc_id"], *T.StructType.fromDDL("held_out boolean, score double").fields]))
