"""Change history of matches: what a merge changes, and scores corrected between versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutbook import schemas
from scoutbook.operators.versions import merge_by_id

MATCH_COLS = schemas.columns(schemas.STORED_MATCHES)
FEED_COLS = ["red_score", "blue_score", "scored", "updated_at"]


def change_feed(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids a merge inserts or changes (any column, null equal to null), with old and new values."""
    o = old.select([F.col(c).alias(f"o_{c}") for c in MATCH_COLS])
    n = new.select([F.col(c).alias(f"n_{c}") for c in MATCH_COLS])
    j = n.join(o, F.col("n_id") == F.col("o_id"), "left")
    same = reduce(lambda a, b: a & b, [F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}")) for c in MATCH_COLS])
    change = F.when(F.col("o_id").isNull(), F.lit("insert")).when(~same, F.lit("update"))
    out = j.select(F.col("n_id").alias("id"), F.col("n_event_id").alias("event_id"), change.alias("change"),
                   *[x for c in FEED_COLS for x in (F.col(f"o_{c}").alias(f"old_{c}"), F.col(f"n_{c}").alias(f"new_{c}"))])
    return out.where(F.col("change").isNotNull())


def score_corrections(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Matches whose scored result differs between versions: first and final scores."""
    cols = ["id", "event_id", "red_score", "blue_score", "scored", "updated_at"]
    s = (stored.select(*cols).withColumn("_src", F.lit(0)).withColumn("landed_at", F.lit(None).cast("timestamp"))
         .withColumn("page_id", F.lit(None).cast("bigint")).withColumn("position", F.lit(None).cast("int")))
    la = landed.select(*cols, "landed_at", "page_id", "position").withColumn("_src", F.lit(1))
    v = s.unionByName(la).where(F.col("id").isNotNull() & (F.col("scored") == F.lit(True))
                                & F.col("red_score").isNotNull() & F.col("blue_score").isNotNull())
    first_key = F.struct(F.col("updated_at").isNotNull(), "updated_at", "_src", "landed_at", "page_id", "position")
    last_key = F.struct(F.col("updated_at").isNotNull(), "updated_at", "_src", "landed_at", "page_id", "position")
    val = F.struct("red_score", "blue_score", "event_id")
    agg = v.groupBy("id").agg(
        F.countDistinct("red_score", "blue_score").alias("versions"),
        F.min_by(val, first_key).alias("f"), F.max_by(val, last_key).alias("l"))
    return agg.where(F.col("versions") > 1).select(
        "id", F.col("l.event_id").alias("event_id"), "versions",
        F.col("f.red_score").alias("first_red"), F.col("f.blue_score").alias("first_blue"),
        F.col("l.red_score").alias("last_red"), F.col("l.blue_score").alias("last_blue"))


def column_drift(stored: DataFrame, landed: DataFrame, cols: list[str], by_updated: bool) -> DataFrame:
    """Per column: stored rows that were landed too, and those whose value a merge would change."""
    both = stored.join(landed.select("id").distinct(), "id", "left_semi")
    new = merge_by_id(both, landed, cols, by_updated).select([F.col(c).alias(f"n_{c}") for c in cols])
    values = [c for c in cols if c != "id"]
    totals = both.join(new, F.col("id") == F.col("n_id")).agg(
        F.count(F.lit(1)).alias("compared"), *[F.count_if(~F.col(c).eqNullSafe(F.col(f"n_{c}"))).alias(c) for c in values])
    return totals.select(F.col("compared").alias("_n"), F.inline(F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col("compared"), F.col(c).alias("changed")) for c in values]))).drop("_n")
