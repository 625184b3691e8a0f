"""1-based positions in a sort order without funnelling a hot group into one task.

A window ``row_number()`` puts every row of a partition key in one task; when
one event holds a large share of all matches that task is the whole job.
``sequence_number`` instead range-partitions on the full sort key (Spark
samples the key, so a hot event is split over many tasks), numbers rows
inside each range partition, and adds the count of rows of the same group in
earlier partitions.  The offset table has one row per (range partition,
group), so it stays small.  The ranged data is checkpointed once so both
uses see the same partition of every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_number(df: DataFrame, partition_cols: list[str], order: list[Column],
                    name: str = "seq", num_partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in partition_cols], *order)
              .withColumn("_pid", F.spark_partition_id())).checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *partition_cols).orderBy(*order)))
    counts = ranged.groupBy("_pid", *partition_cols).agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*partition_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    out = local.join(offsets.select("_pid", *[F.col(c).alias(f"_o_{c}") for c in partition_cols], "_off")
                     .withColumnRenamed("_pid", "_opid"),
                     (local["_pid"] == F.col("_opid")) &
                     _all([local[c].eqNullSafe(F.col(f"_o_{c}")) for c in partition_cols]))
    return (out.withColumn(name, (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_opid", "_local", "_off", *[f"_o_{c}" for c in partition_cols]))


def _all(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, name: str,
                    salt_col: str, salts: int = 64) -> DataFrame:
    """Rows ranked 1..k within each group, exactly, without sorting a hot group in one task.

    The group is first cut into `salts` slices by a hash of `salt_col`; each slice keeps
    its own top k, and the final ranking runs over at most k·salts rows per group.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salts))
    first = (df.withColumn("_salt", salt)
             .withColumn("_r", F.row_number().over(Window.partitionBy(*group_cols, "_salt").orderBy(*order)))
             .where(F.col("_r") <= k).drop("_salt", "_r"))
    ranked = first.withColumn(name, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)).cast("bigint"))
    return ranked.where(F.col(name) <= k)
