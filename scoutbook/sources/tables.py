"""Stored tables: declared-schema reads, existence probes and descriptions.

A table lives at ``<root>/<name>.parquet`` (a file or a folder of part files).
An absent table reads as an empty frame with its declared columns, so jobs
that depend on it still plan and run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoutbook import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    return path_exists(spark, table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table whole with its declared schema; absent reads as empty."""
    schema = schema or schemas.STORED[name]
    if not table_exists(spark, root, name):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_optional(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Like read_table, but None for an absent table (the caller decides what absence means)."""
    if not table_exists(spark, root, name):
        return None
    return read_table(spark, root, name)


def read_pages(spark: SparkSession, root: str, listing: str) -> DataFrame:
    """Landed pages of one listing ('events', 'teams', 'matches', 'rankings'), declared schema."""
    schema = schemas.page_schema(schemas.RECORDS[listing])
    name = schemas.PAGE_TABLES[listing]
    if not table_exists(spark, root, name):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path(root, name))


def describe_tables(spark: SparkSession, root: str,
                    names: list[str] | None = None) -> DataFrame:
    """One row per column of each stored table; an absent table gives one row with exists=false.

    Only file metadata is read (the parquet footer schema), never the rows.
    """
    names = names or list(schemas.STORED)
    rows = []
    for name in names:
        if table_exists(spark, root, name):
            found = spark.read.parquet(table_path(root, name)).schema
            for pos, field in enumerate(found.fields, start=1):
                rows.append((name, field.name, pos, field.dataType.simpleString(), True))
        else:
            rows.append((name, None, None, None, False))
    schema = "table_name string, column_name string, position int, data_type string, exists boolean"
    return spark.createDataFrame(rows, schema)


def table_counts(spark: SparkSession, root: str,
                 names: list[str] | None = None) -> DataFrame:
    """Row count per stored table, as one union of global aggregates (one job).

    An absent table gives null row_count and null is_empty.
    """
    names = names or list(schemas.STORED)
    parts = []
    for name in names:
        if table_exists(spark, root, name):
            df = spark.read.schema(schemas.STORED[name]).parquet(table_path(root, name))
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), "row_count"))
        else:
            parts.append(spark.createDataFrame([(name, None)], "table_name string, row_count bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("is_empty", F.col("row_count") == 0)
