"""Incremental sync: which events to reload, and the four upserts.

The decisions follow the stored state *before* any write: an event is
settled once more than ``grace_days`` calendar days (UTC midnights) have
passed since its end, and upcoming while its end is more than ``grace_days``
ahead.  Settled events whose children are already stored, and upcoming
events, need no reload; every other listed event is reloaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutbook import schemas
from scoutbook.functions.columns import utc_days_crossed
from scoutbook.operators import flatten, versions
from scoutbook.plans import selection
from scoutbook.plans.selection import ts_literal
from scoutbook.sources.store import VersionedTable


def event_sync_status(events: DataFrame, as_of, grace_days: int = 2) -> DataFrame:
    days = utc_days_crossed(F.col("end"), ts_literal(as_of)).cast("int")
    status = (F.when(days.isNull(), F.lit(None))
              .when(days > grace_days, "settled").when(days < -grace_days, "upcoming").otherwise("window"))
    return events.select("id", "end", days.alias("days_since_end"), status.alias("status"))


def skip_children(spark: SparkSession, events: DataFrame | None, children: DataFrame | None,
                  as_of, grace_days: int = 2) -> DataFrame:
    """Events needing no reload of a child table: settled with child rows, or upcoming.

    An absent events or child table (None) skips nothing; an empty child table
    still skips the upcoming events.
    """
    if events is None or children is None:
        return spark.createDataFrame([], "id bigint")
    st = event_sync_status(events, as_of, grace_days)
    settled = (st.where(F.col("status") == "settled").select("id")
               .join(children.select(F.col("event_id").alias("id")), "id", "left_semi"))
    upcoming = st.where(F.col("status") == "upcoming").select("id")
    return settled.unionByName(upcoming).distinct()


def sync_plan(listed: DataFrame, skip_matches: DataFrame, skip_rankings: DataFrame) -> DataFrame:
    ids = listed.select("id").distinct()
    m = ids.join(skip_matches, "id", "left_anti").select(F.lit("matches").alias("table_name"),
                                                         F.col("id").alias("event_id"))
    r = ids.join(skip_rankings, "id", "left_anti").select(F.lit("rankings").alias("table_name"),
                                                          F.col("id").alias("event_id"))
    return m.unionByName(r)


def dimension_sync_check(spark: SparkSession, listed: DataFrame, stored_events: DataFrame | None) -> DataFrame:
    """One row: listed ids, stored rows, listed ids not stored, and whether to reload dimensions.

    The rule compares counts only: equal counts mean no reload even when some
    listed ids are missing, which `missing` makes visible.
    """
    ids = listed.select("id").where(F.col("id").isNotNull()).distinct()
    n_listed = ids.agg(F.count(F.lit(1)).alias("listed"))
    if stored_events is None:
        return n_listed.select("listed", F.lit(None).cast("bigint").alias("stored"),
                               F.col("listed").alias("missing"), F.lit(True).alias("sync"))
    parts = [ids.select(F.lit("listed").alias("k")),
             stored_events.select(F.lit("stored").alias("k")),
             ids.join(stored_events.select("id"), "id", "left_anti").select(F.lit("missing").alias("k"))]
    return _one_row_counts(parts, ["listed", "stored", "missing"]).select(
        "listed", "stored", "missing", (F.col("stored") != F.col("listed")).alias("sync"))


def _one_row_counts(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """Counts of several frames as one row: a tagged union and one global aggregate, no join."""
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    # The seed row guarantees one output row even when every part is empty.
    u = u.unionByName(u.sparkSession.createDataFrame([("",)], "k string"))
    return u.agg(*[F.count(F.when(F.col("k") == n, 1)).alias(n) for n in names])


def _counts(name: str, new: DataFrame, stored: DataFrame, landed_ids: DataFrame) -> DataFrame:
    old = stored.select("id").where(F.col("id").isNotNull()).distinct()
    parts = [new.select(F.lit("rows").alias("k")),
             new.select("id").join(old, "id", "left_anti").select(F.lit("inserted").alias("k")),
             old.join(landed_ids, "id", "left_semi").select(F.lit("replaced").alias("k"))]
    return _one_row_counts(parts, ["rows", "inserted", "replaced"]).select(
        F.lit(name).alias("table_name"), "rows", "inserted", "replaced")


def incremental_sync(spark: SparkSession, pages: dict[str, DataFrame], stored: dict[str, DataFrame | None],
                     out: dict[str, VersionedTable], as_of, region: str, since,
                     division: int | None = 1, grades: list[str] | None = None,
                     grace_days: int = 2) -> DataFrame:
    """Plan against the stored state, then write new versions of the four tables.

    pages: listing -> landed pages; stored: 'events'/'teams'/'matches'/'rankings' -> stored
    table (None if absent); out: the same keys -> versioned table to write.  Returns one
    row per table: rows after the load, ids inserted, stored ids that got a landed version.
    Events and teams are written only when the dimension check asks for it.
    """
    def table(k):
        df = stored.get(k)
        return df if df is not None else spark.createDataFrame([], schemas.STORED[f"stored_{k}"])

    flat = {k: flatten.FLATTENERS[k](pages[k]) for k in ("events", "teams", "matches", "rankings")}
    cur_events = versions.latest_landed(flat["events"], selection.EVENT_COLS + ["region"])
    listed = selection.events_in_region_since(cur_events, region, since).select("id").checkpoint()
    check = dimension_sync_check(spark, listed, stored.get("events")).first()
    plan = sync_plan(listed, skip_children(spark, stored.get("events"), stored.get("matches"), as_of, grace_days),
                     skip_children(spark, stored.get("events"), stored.get("rankings"), as_of, grace_days))
    plan = plan.checkpoint()  # fixed before anything is written

    results = []
    if check["sync"]:
        ev_landed = flat["events"].join(listed, "id", "left_semi")
        merged = versions.merge_by_id(table("events"), ev_landed, selection.EVENT_COLS, by_updated=False)
        v = out["events"].write(merged)
        results.append(_counts("events", out["events"].read(v), table("events"), ev_landed.select("id")))
        attend = selection.attendance(table("matches"), flat["matches"])
        wanted = selection.teams_for_events(versions.latest_landed(flat["teams"], selection.TEAM_COLS),
                                            listed, attend, grades).select("id")
        tm_landed = flat["teams"].join(wanted, "id", "left_semi")
        merged = versions.merge_by_id(table("teams"), tm_landed, selection.TEAM_COLS, by_updated=False)
        v = out["teams"].write(merged)
        results.append(_counts("teams", out["teams"].read(v), table("teams"), tm_landed.select("id")))
    else:
        for k in ("events", "teams"):
            empty = spark.createDataFrame([], "id bigint")
            results.append(_counts(k, table(k), table(k), empty))

    for k, cols, by_updated in (("matches", selection.MATCH_COLS, True),
                                ("rankings", selection.RANKING_COLS, False)):
        ids = plan.where(F.col("table_name") == k).select(F.col("event_id").alias("id"))
        landed = selection.children_for_events(flat[k], ids, cols + ["landed_at", "page_id", "position"], division)
        merged = versions.merge_by_id(table(k), landed, cols, by_updated=by_updated)
        v = out[k].write(merged)
        results.append(_counts(k, out[k].read(v), table(k), landed.select("id")))

    res = results[0]
    for r in results[1:]:
        res = res.unionByName(r)
    return res
