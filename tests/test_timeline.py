"""Match versions hold exactly what a merge would have given at any moment."""

import datetime as dt

from pyspark.sql import functions as F

from scoutbook import jobs, schemas
from scoutbook.operators import flatten, timeline, versions
from scoutbook.sources import tables
from tests.builders import match_row, matches_df
from tests.compare import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_versions_at_any_moment_equal_the_merge_of_what_was_updated_by_then(spark):
    root = data_dir("sf0.001")
    stored = tables.read_table(spark, root, "stored_matches")
    landed = flatten.flatten_matches(tables.read_pages(spark, root, "matches")).cache()
    found = jobs.match_versions(spark, root).cache()
    newest = found.where("valid_to is null").drop("valid_to")
    assert rows(newest) == rows(versions.merge_by_id(stored, landed, timeline.MATCH_COLS, by_updated=True))
    times = [r[0] for r in found.where("valid_to is not null").select("valid_to").distinct().orderBy("valid_to").collect()]
    for moment in (times[0], times[len(times) // 2] - dt.timedelta(microseconds=1), times[-1]):
        then = F.lit(moment)
        known = F.col("updated_at").isNull() | (F.col("updated_at") <= then)
        want = versions.merge_by_id(stored.where(known), landed.where(known), timeline.MATCH_COLS, by_updated=True)
        assert rows(timeline.matches_at(found, then)) == rows(want)


def test_form_of_made_up_matches(spark):
    def at(hour):
        return dt.datetime(2026, 4, 2, hour)
    played = [match_row(1, [1, 2], [3, 4], 30, 20, started=at(9)), match_row(2, [1, 1], [1, 5], 10, 10, event=2, scheduled=at(10)),
              match_row(3, [1, None], [2, 3], 0, 0, scored=False, started=at(11)), match_row(4, [1, 3], [2, 4], 5, 50, started=at(11)),
              match_row(5, [1, 2], [3, 4], 1, 2)]
    ranks = [(9, 1, 0, 1, 4, 7), (9, 2, 0, 1, 3, 8), (11, 3, 0, 1, 9, 9), (8, 1, 1, None, 1, 1)]
    ranks = spark.createDataFrame([(at(h), *r) for h, *r in ranks],
                                  "landed_at timestamp, page_id long, position int, team_id long, rank long, event_id long")
    found = {(r["match_id"], r["color"], r["team_id"]): tuple(r)[4:] for r in
             timeline.pre_match_form(matches_df(spark, played), ranks).collect()}
    assert len(found) == 18
    assert found[1, "red", 1] == (0, 0, 0, None, None, None)
    assert found[2, "red", 1] == found[2, "blue", 1] == (1, 1, 0, 30.0, 3, 8)
    assert found[3, "red", 1] == found[4, "red", 1] == (3, 1, 2, 50 / 3, 3, 8)  # both colours of match 2, none at 11
    assert found[5, "red", 1] == (0, 0, 0, None, None, None)  # no time


def test_empty_tables(spark):
    none = spark.createDataFrame([], schemas.STORED_MATCHES)
    landed = none.select("*", F.lit(None).cast("timestamp").alias("landed_at"), F.lit(1).alias("page_id"), F.lit(1).alias("position"))
    assert timeline.match_versions(none, landed).collect() == []
