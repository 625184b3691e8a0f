"""Loads that let only sound data through and set the rest aside.

What fails is written to ``<folder>/quarantine``; what passes is merged into the stored tables, written
to ``<folder>/tables``.  Both are complete before anything is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoutbook import schemas
from scoutbook.operators import flatten, quality
from scoutbook.operators.versions import merge_by_id
from scoutbook.sources.store import VersionedTable


def loaded_table(spark: SparkSession, folder: str, listing: str) -> VersionedTable:
    """The table that a load into folder keeps for a listing."""
    return VersionedTable(spark, f"{folder}/tables/{listing}", schemas.STORED[f"stored_{listing}"])


def _merge(spark: SparkSession, folder: str, listing: str, stored: DataFrame, records: DataFrame) -> None:
    table = loaded_table(spark, folder, listing)
    table.write(merge_by_id(stored, records, [f.name for f in table.schema], by_updated=listing == "matches"))


def load_valid_pages(spark: SparkSession, pages: dict[str, DataFrame], stored: dict[str, DataFrame], folder: str) -> DataFrame:
    """Merge the records of consistent pages; returns the envelope checks of all pages."""
    checks = None
    for listing, landed in pages.items():
        good, bad = quality.split_valid_pages(landed)
        bad.write.parquet(f"{folder}/quarantine/{listing}")
        _merge(spark, folder, listing, stored[listing], flatten.FLATTENERS[listing](good))
        found = quality.page_checks(landed, listing)
        checks = found if checks is None else checks.unionByName(found)
    return checks


def load_clean_matches(spark: SparkSession, pages: DataFrame, stored: DataFrame, folder: str) -> DataFrame:
    """Merge the match records that pass every check; returns the others with their reasons, as quarantined."""
    quality.match_record_failures(pages).write.parquet(f"{folder}/quarantine")
    _merge(spark, folder, "matches", stored, flatten.flatten_match_records(quality.clean_match_records(pages)))
    return spark.read.parquet(f"{folder}/quarantine")
