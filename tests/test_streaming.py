"""Streams over landed page files: any batch split, restarts and replays give the batch result."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from scoutbook import jobs, schemas
from scoutbook.operators import flatten, versions
from scoutbook.operators.ratings import solve_ratings
from scoutbook.sources import tables
from scoutbook.sources.store import UpsertLog
from tests.compare import data_dir

COLS = schemas.columns(schemas.STORED_MATCHES)


def _land(pages, folder, parts, which):
    """Write landing batches `which` of `parts` (oldest landing first), one file each."""
    ordered = pages.withColumn("_part", F.ntile(parts).over(Window.orderBy("landed_at", "page_id")))
    for i in which:
        ordered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def _sorted(df):
    return sorted(map(tuple, df.select(*df.columns).collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_replayed_batch_is_a_no_op(spark, scratch):
    root = data_dir("sf0.001")
    stored = tables.read_table(spark, root, "stored_rankings")
    landed = flatten.flatten_rankings(tables.read_pages(spark, root, "rankings"))
    log = UpsertLog(spark, f"{scratch}/t", schemas.STORED_RANKINGS, by_updated=False)
    log.initialise(stored)
    log.append(1, landed)
    log.append(1, landed.limit(0))  # the same batch again: its complete delta is kept
    cols = schemas.columns(schemas.STORED_RANKINGS)
    assert _sorted(log.current()) == _sorted(versions.merge_by_id(stored, landed, cols, False))
    log.compact(1)
    assert _sorted(log.current()) == _sorted(versions.merge_by_id(stored, landed, cols, False))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_streaming_ratings_equal_batch_ratings(spark, sf):
    root = data_dir(sf)
    got = jobs.streaming_ratings(spark, root).toPandas()
    stored = tables.read_table(spark, root, "stored_matches")
    merged = versions.merge_by_id(stored, flatten.flatten_matches(tables.read_pages(spark, root, "matches")),
                                  COLS, by_updated=True)
    want = solve_ratings(merged).toPandas()
    j = want.merge(got, on=["event_id", "team_id"], how="outer", suffixes=("", "_s"), indicator=True)
    assert (j._merge == "both").all()
    assert ((j.opr - j.opr_s).abs() < 1e-6).all() and ((j.ccwm - j.ccwm_s).abs() < 1e-6).all()


def daily_scores(matches):
    """The daily table from whole matches."""
    played = matches.where("scored and red_score is not null and blue_score is not null")
    return played.groupBy(F.to_date("started").alias("day")).agg(
        F.count("*").alias("matches"), (F.sum(F.col("red_score") + F.col("blue_score")) / (2 * F.count("*"))).alias("mean"),
        F.max(F.greatest("red_score", "blue_score")).alias("max"))


def equal_ratings(got, want):
    j = want.toPandas().merge(got.toPandas(), on=["event_id", "team_id"], how="outer", suffixes=("", "_s"), indicator=True)
    return (j._merge == "both").all() and all(((j[c] - j[f"{c}_s"]).abs() < 1e-6).all() for c in ("opr", "ccwm", "dpr"))


def leave_unfinished(spark, table, n):
    """What a write stopped midway leaves: a folder of the batch without marker, with some rows."""
    path = f"{table.path}/v{n:06d}"
    spark.createDataFrame([], table.schema).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
    assert not table.has_version(f"v{n:06d}")
