"""The text operators applied to whole tables of a folder.

Each function takes (spark, folder) and reads ``<folder>/<table>.parquet``.  Tokenizer files come
from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutbook.llm import (centroids, decontamination, html_text, line_dedup, near_duplicates, packing, personal_data,
                           quality, quality_score, token_counts, token_files, vector_codes, vectors, warc)
from scoutbook.llm.tables import materialise, read
from scoutbook.sources.store import new_run_folder

#: A document above this many tokens is marked as over the limit.
TOKEN_LIMIT = 512
#: A document counts as good from this probability.
LEAST_SCORE = 0.3
#: Tokens in a packed training sequence.
SEQUENCE_TOKENS = 2048


def tokenizer_definition(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counts = token_counts.count_tokens(read(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k.json"),
                                       new_run_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(read(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark passages, with the item and the longest overlap."""
    return decontamination.benchmark_overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' tokens packed into training sequences: one row for each piece of a document."""
    return pack_documents(read(spark, folder, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pieces of documents with the checksum of their ids and their place in a sequence."""
    pieces = materialise(packing.token_pieces(documents, tokenizer_definition("word_bpe_49k.json"), 1, SEQUENCE_TOKENS)
                         .withColumn("ids_crc32", F.crc32("ids")), "token-pieces")
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids written to ORC files and read back, as a checksum."""
    path = new_run_folder(spark, "token-files")
    token_files.write_token_files(read(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k.json"), 0, path)
    return token_files.with_ids_crc32(token_files.read_token_files(spark, path))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the rules' combined votes keep it."""
    return quality.judge(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them other documents keep, and a digest of the rest."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(documents, line_dedup.keep_bitmaps(documents)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to a WARC archive and read back, without the payloads."""
    path = new_run_folder(spark, "warc")
    warc.write_archive(read(spark, folder, "pages"), path)
    return warc.read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return html_text.extract_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of well-formed spans, and all spans."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    strict = F.filter("spans", lambda s: s.strict)
    found = personal_data.find_personal_data(read(spark, folder, "documents"))
    def count(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined(strict), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding compressed to eight bytes, with its error, that of its label, and a digest of the codebooks."""
    coded, books = vector_codes.compress(read(spark, folder, "embeddings"), ["label"])
    return vectors.with_group_total(coded, "label", "error", "label_error").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(vectors.digest(books)).alias("codebooks_sha256"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding and its distance, with sums over the cluster and over all embeddings.

    A sum beyond 64 bits is null.
    """
    found, middles = centroids.cluster(read(spark, folder, "embeddings"), [])
    total = F.sum(F.col("distance").cast("decimal(38)")).alias("total")
    sums = {r["cluster"]: int(r["total"]) for r in found.groupBy("cluster").agg(total).collect()}

    def fitting(value: int) -> int | None:
        return value if value < 2**63 else None

    about = spark.createDataFrame(
        [(k, fitting(sums.get(k, 0)), fitting(sum(sums.values())), vectors.digest(middle)) for k, middle in enumerate(middles)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality of every document, learned from labels, and the decision it gives."""
    scored = quality_score.score_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_SCORE).cast("int"))
