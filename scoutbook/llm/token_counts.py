"""Token counts through a cache keyed by content and tokenizer digests.

A text's count is stored under the SHA-256 of its content and the digest of the tokenizer's
definition.  A run looks every document up, encodes each distinct text that is missing once, and
appends the new counts to the cache, so copies and unchanged documents of later runs cost a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoutbook.llm.tables import maybe_in
from scoutbook.llm.text_tokenizer import tokenizer_version, worker_tokenizer
from scoutbook.sources.tables import path_exists

CACHE = T.StructType([T.StructField("content", T.BinaryType()), T.StructField("tokenizer", T.StringType()),
                      T.StructField("n_tokens", T.LongType())])
#: Rows encoded at once within a task.
ROWS = 256


def content_digest(text):
    """Digest of a text's content; null has the content of an empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def count_tokens(documents: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """Rows (doc_id, n_bytes, n_tokens): UTF-8 bytes and tokens of each whole text.

    documents: doc_id, text and any other columns, which are ignored; tokenizer: the definition (JSON
    text) of a tokenizers file; cache: folder of the stored counts, which is created or appended to.
    Null texts count as empty, rows that repeat are counted each, and an empty table gives none.
    """
    spark = documents.sparkSession
    version = tokenizer_version(tokenizer)
    known = spark.read.schema(CACHE).parquet(cache) if path_exists(spark, cache) else None
    texts = documents.select("doc_id", "text", content_digest(F.col("text")).alias("content"))
    missing = texts.groupBy("content").agg(F.min("doc_id").alias("first_id"))
    if known is not None:
        missing = missing.join(known.where(F.col("tokenizer") == version), "content", "left_anti")
        texts = maybe_in(texts, "content", missing)
    # One document stands for each missing content; its id spreads equal texts over all tasks.
    chosen = texts.join(missing.withColumnRenamed("content", "wanted").hint("shuffle_hash"),
                        F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("content") == F.col("wanted")),
                        "left_semi")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_tokenizer(tokenizer, version)
        for batch in batches:
            for i in range(0, len(batch), ROWS):
                part = batch.slice(i, ROWS)
                counts = [len(ids) // 4 for ids in encoder.encode(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("content"), pa.array([version] * len(counts), pa.string()), pa.array(counts, pa.int64())],
                    names=CACHE.names)

    counted = chosen.select("content", "text").mapInArrow(encode, CACHE)
    counted.write.mode("append").parquet(cache)
    # Rows that share id and text were counted each; the counts are equal.
    counts = (spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
              .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))
    sizes = documents.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                             content_digest(F.col("text")).alias("content"))
    return sizes.join(counts, "content", "left").select("doc_id", "n_bytes", "n_tokens")
