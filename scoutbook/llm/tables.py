"""Reading text tables and writing intermediate tables to shared storage."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import scoutbook
from scoutbook.sources.store import new_run_folder

#: Bits of the filter of maybe_in: 2^23 bits are at most 131,072 rows of one long.
FILTER_BITS = 1 << 23


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` of a folder; the session's workers can then run this package's code."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write df once to a fresh folder of the shared checkpoint directory and read it back.

    Later steps then read the written columns they need instead of repeating the work, and a
    lost executor loses nothing.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filter_words(keys: DataFrame, slots: list[Column]) -> DataFrame:
    """Set bits of a fixed-size filter: rows (word, mask), at most bits / 64 of them however many keys."""
    return (keys.select(F.explode(F.array(*slots)).alias("slot"))
            .groupBy(F.shiftright("slot", 6).cast("int").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("mask")))


def maybe_in(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of df whose column may be among the same column of keys; rows it drops are surely not.

    The keys go into a fixed-size filter, which can be broadcast however large they are.
    """
    def slot(c: str) -> Column:
        return F.xxhash64(c).bitwiseAND(F.lit(FILTER_BITS - 1))

    words = filter_words(keys, [slot(column)]).select(F.col("word").alias("_word"), F.col("mask").alias("_mask"))
    return (df.withColumn("_slot", slot(column))
            .join(F.broadcast(words), F.shiftright("_slot", 6).cast("int") == F.col("_word"))
            .where(F.expr("shiftright(_mask, cast(_slot & 63 as int)) & 1L") == 1)
            .drop("_slot", "_word", "_mask"))


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers, once per application."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(scoutbook.__file__).parent
    archive = Path(tempfile.mkdtemp(prefix="scoutbook-package-")) / "scoutbook.zip"
    with zipfile.ZipFile(archive, "w") as z:
        for path in sorted(package.rglob("*.py")):
            z.write(path, path.relative_to(package.parent))
    context.addPyFile(str(archive))
    _shipped.add(context.applicationId)
