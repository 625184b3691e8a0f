"""Token ids of documents as ORC files in document order.

Ids are an integer list column, which ORC stores with run-length encoding in stripes.  Row indexes
and Bloom filters on doc_id let a reader skip stripes and row groups for a document, and every
stripe can be read by a task of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutbook.llm.text_tokenizer import tokenizer_version, worker_tokenizer

SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
#: Rows between entries of the row index, and bytes of a stripe.
INDEX_ROWS, STRIPE_BYTES = 1000, 16 << 20


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Write each document's ids and the end id to ORC files below path, in ascending doc_id order.

    documents: doc_id, text and any other columns, which are ignored.  A null text is empty and a
    row without doc_id comes first; rows that repeat are written each.
    """
    version = tokenizer_version(tokenizer)
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tokenizer(tokenizer, version)
        part, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            for i in range(0, len(batch), 256):
                rows = batch.slice(i, 256)
                ids = [found + end for found in encoder.encode(rows.column(1).to_pylist())]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.concatenate([[0], np.cumsum(sizes)])
                values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(ids), part, np.int32)), pa.array(written + ends[:-1]),
                     pa.array(sizes), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"])
                written += int(ends[-1])

    (documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SCHEMA).write.option("orc.bloom.filter.columns", "doc_id")
     .option("orc.row.index.stride", INDEX_ROWS).option("orc.stripe.size", STRIPE_BYTES).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids); start counts the ids of all documents before."""
    rows = spark.read.schema(SCHEMA).orc(path)
    # One row for each written part; their order is that of their documents.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("first_id"))
    before = Window.orderBy(F.asc_nulls_first("first_id"), "part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return (rows.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


def with_ids_crc32(tokens: DataFrame) -> DataFrame:
    """tokens (doc_id, start, n_tokens, ids) with the CRC-32 of the little-endian ids in their place."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            raw = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False)).view(np.uint8))
            at = (lists.offsets.to_numpy() * 4).tolist()
            sums = [zlib.crc32(raw[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
