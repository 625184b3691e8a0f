from pyspark.sql import functions as F

from scoutbook.operators import flatten
from tests.builders import at, match_record, page, pages_df


def test_alliances_follow_colour_not_order(spark):
    recs = [
        match_record(1, [("blue", 5, [30, 40]), ("red", 7, [10, 20])]),
        match_record(2, [("red", 7, [10]), ("blue", 5, [30, 40, 50])]),   # one team; a third team ignored
        match_record(3, [("red", 9, [10, 20])]),                           # only one alliance
        match_record(4, [("green", 1, [1, 2]), ("red", 3, [10, None]), ("red", 99, [77, 78])]),
    ]
    df = flatten.flatten_matches(pages_df(spark, "matches", [page(1, recs, at(1))]))
    rows = {r.id: r for r in df.collect()}
    assert (rows[1].red_score, rows[1].red_0_id, rows[1].red_1_id, rows[1].blue_0_id) == (7, 10, 20, 30)
    assert (rows[2].red_0_id, rows[2].red_1_id, rows[2].blue_1_id) == (10, None, 40)
    assert (rows[3].blue_score, rows[3].blue_0_id, rows[3].blue_0_name) == (None, None, None)
    assert (rows[4].red_score, rows[4].red_0_id, rows[4].red_1_id, rows[4].blue_score) == (3, 10, None, None)
    assert [r.position for r in df.orderBy("position").collect()] == [0, 1, 2, 3]


def test_times_parse_offsets_and_reject_other_text(spark):
    recs = [match_record(1, [], updated="2026-04-01T10:00:00-05:00", scheduled="2026-04-01T10:00:00Z"),
            match_record(2, [], updated="yesterday", scheduled="2026-04-01 10:00:00"),
            match_record(3, [], updated=None, scheduled="2026-04-01T10:00:00.250+02:00")]
    rows = {r.id: r for r in flatten.flatten_matches(pages_df(spark, "matches", [page(1, recs, at(1))])).collect()}
    assert rows[1].updated_at.isoformat() == "2026-04-01T15:00:00"
    assert rows[1].scheduled.isoformat() == "2026-04-01T10:00:00"
    assert rows[2].updated_at is None and rows[2].scheduled is None
    assert rows[3].updated_at is None and rows[3].scheduled.isoformat() == "2026-04-01T08:00:00.250000"


def test_empty_page_gives_no_rows_and_same_schema(spark):
    pages = pages_df(spark, "matches", [page(1, [], at(1))])
    df = flatten.flatten_matches(pages)
    assert df.count() == 0
    assert len(df.columns) == 26
    assert flatten.page_records({"matches": pages}).count() == 0


def test_conform_adds_nulls_and_drops_extra(spark):
    from pyspark.sql import types as T
    src = spark.createDataFrame([(1, "x")], "a bigint, extra string")
    target = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.TimestampType())])
    out = flatten.conform(src, target)
    assert out.columns == ["a", "b"] and out.schema["b"].dataType == T.TimestampType()
    assert out.where(F.col("b").isNull()).count() == 1
