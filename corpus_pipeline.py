"""A training corpus from raw documents, stage by stage.

Stages take (spark, docs, folder) and return the documents they keep, with the columns of
``documents``; the last returns the packed sequences.  ``run`` writes each stage's result as
Parquet to the session's shared checkpoint folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutbook.llm import decontamination, jobs, line_dedup, near_duplicates, quality
from scoutbook.llm.tables import materialise, read, ship_package


def without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """docs without the rows whose doc_id is in unwanted; rows without doc_id stay."""
    ids = unwanted.select(F.col("doc_id").alias("_unwanted")).distinct()
    return docs.join(ids.hint("shuffle_hash"), F.col("doc_id") == F.col("_unwanted"), "left_anti")


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules' votes keep."""
    ship_package(spark)
    return quality.keep_good(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long lines that later documents hold too; n_chars follows the text."""
    ship_package(spark)
    kept = line_dedup.drop_common_lines(docs, line_dedup.keep_bitmaps(docs))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every near-duplicate group, and all that hold the last copy of a repeated line.

    Line dedup leaves a repeated line in one document only, so dropping that document would take the
    line out of the corpus.  A group without such documents keeps the largest doc_id.
    """
    ship_package(spark)
    groups = materialise(near_duplicates.near_duplicate_groups(docs).where("doc_id is not null"), "near-duplicate-groups")
    alike = groups.where("doc_id <> component_id").select(F.explode(F.array("doc_id", "component_id")).alias("doc_id"))
    holders = line_dedup.last_copies(read(spark, folder, "documents"), docs, alike).withColumn("holds", F.lit(True))
    marked = materialise(groups.join(holders, "doc_id", "left").withColumn("holds", F.coalesce("holds", F.lit(False))),
                         "near-duplicate-choice")
    chosen = marked.groupBy("component_id").agg(F.max(F.struct("holds", "doc_id"))["doc_id"].alias("chosen"))
    return without(docs, marked.where("not holds").join(chosen, F.col("doc_id") == F.col("chosen"), "left_anti"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return without(docs, decontamination.benchmark_overlaps(docs, read(spark, folder, "benchmark")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents' tokens with their places in training sequences."""
    ship_package(spark)
    return jobs.pack_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the folder's documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
