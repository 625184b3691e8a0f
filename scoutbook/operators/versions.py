"""Choosing the current version of each record, and upserts by id.

Records are landed many times.  The current version of an id is the one with
the greatest ordering key; the key depends on the table:

* events, teams, rankings: a landed version beats the stored row, then the
  later ``landed_at``, the larger ``page_id``, the larger ``position``;
* matches: first the latest ``updated_at`` (null is older than any value),
  then the same rule.

The choice is a ``max_by`` aggregate keyed on ``id``.  It has a partial
(map-side) phase, so an id landed a million times is reduced in every map
task before the shuffle, and no task ever holds a whole hot id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STORED_SOURCE = 0
LANDED_SOURCE = 1


def _order_key(by_updated: bool) -> Column:
    parts = []
    if by_updated:
        parts += [F.col("updated_at").isNotNull(), F.col("updated_at")]
    parts += [F.col("_src"), F.col("landed_at"), F.col("page_id"), F.col("position")]
    return F.struct(*parts)


def tag_stored(df: DataFrame) -> DataFrame:
    """Mark stored rows: they lose every tie to a landed version and carry no landing data."""
    return _tag(df, STORED_SOURCE)


def tag_landed(df: DataFrame) -> DataFrame:
    return _tag(df, LANDED_SOURCE)


def _tag(df: DataFrame, src: int) -> DataFrame:
    if src == STORED_SOURCE:
        return (df.withColumn("_src", F.lit(STORED_SOURCE))
                  .withColumn("landed_at", F.lit(None).cast("timestamp"))
                  .withColumn("page_id", F.lit(None).cast("bigint"))
                  .withColumn("position", F.lit(None).cast("int")))
    return df.withColumn("_src", F.lit(LANDED_SOURCE))


def pick_current(versions: DataFrame, cols: list[str], by_updated: bool,
                 keep_provenance: bool = False, keys: list[str] | None = None) -> DataFrame:
    """One row per non-null id (or combination of keys, id among them): the version with the greatest ordering key."""
    keys = keys or ["id"]
    value_cols = [c for c in cols if c not in keys]
    if keep_provenance:
        value_cols += ["_src", "landed_at", "page_id", "position"]
    versions = versions.withColumn("position", F.col("position").cast("int"))
    picked = (versions.where(F.col("id").isNotNull())
              .groupBy(*keys)
              .agg(F.max_by(F.struct(*value_cols), _order_key(by_updated)).alias("_w")))
    return picked.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in value_cols])


def latest_landed(flat: DataFrame, cols: list[str], by_updated: bool = False) -> DataFrame:
    """Current landed version of every id among flattened records (stored state not involved)."""
    return pick_current(_tag(flat, LANDED_SOURCE), cols, by_updated)


def merge_by_id(stored: DataFrame, landed: DataFrame, cols: list[str], by_updated: bool,
                keep_provenance: bool = False) -> DataFrame:
    """Upsert: every id of either side once, the winning whole row replacing the old one.

    Ids only in ``stored`` keep their row; nothing is deleted; landed rows with a
    null id are dropped.  Re-merging the same pages gives the same table, and the
    result does not depend on the order in which pages were read.
    """
    both = (_tag(stored.select(*cols), STORED_SOURCE)
            .unionByName(_tag(landed.select(*cols, "landed_at", "page_id", "position"),
                              LANDED_SOURCE)))
    return pick_current(both, cols, by_updated, keep_provenance)
