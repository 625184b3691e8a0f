"""Reports over stored tables and ratings: leaderboards, schedules, standings, summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoutbook.functions.columns import display_time, event_label, team_label
from scoutbook.operators.alliances import alliance_rows, participants, played
from scoutbook.operators.sequence import sequence_number, top_k_per_group


def labelled_ratings(ratings: DataFrame, teams: DataFrame) -> DataFrame:
    """Ratings of stored teams with number and 'name - organisation' label.

    The phantom and unstored teams are dropped here, after solving, so they
    still take their share of alliance scores.
    """
    t = teams.select(F.col("id").alias("team_id"), "number",
                     team_label(F.col("team_name"), F.col("organization")).alias("team_name"))
    return ratings.join(t, "team_id").select("event_id", "team_id", "number", "team_name", "opr", "dpr", "ccwm")


def rating_leaderboard(ratings: DataFrame, teams: DataFrame) -> DataFrame:
    """Labelled ratings placed within each event by OPR (best first, ties by team id).

    Places come from a range-partitioned sequence, so a very large event is
    numbered by many tasks rather than sorted in one.
    """
    order = [F.desc("opr"), F.asc("team_id")]
    return sequence_number(labelled_ratings(ratings, teams), ["event_id"], order, "place")


def ratings_with_ranks(leaderboard: DataFrame, rankings: DataFrame) -> DataFrame:
    r = rankings.select(
        "event_id", "team_id", F.col("id").alias("ranking_id"), "division_id",
        F.col("team_name").alias("ranking_team_name"), "rank", "wins", "losses", "ties", "wp", "ap",
        "sp", "high_score", "average_points", "total_points")
    j = leaderboard.join(r, ["event_id", "team_id"])
    return j.select("event_id", "team_id", "ranking_id", "number", "team_name", "opr", "dpr", "ccwm",
                    "division_id", "ranking_team_name", "rank", "wins", "losses", "ties", "wp", "ap",
                    "sp", "high_score", "average_points", "total_points")


def comparison_series(rwr: DataFrame) -> DataFrame:
    """Chart points: average points vs rank, average points vs OPR, rank vs OPR."""
    ap = F.col("average_points").cast("double")
    rk = F.col("rank").cast("double")
    opr = F.col("opr").cast("double")
    series = F.array(
        F.struct(F.lit("avg_points_vs_rank").alias("series"), ap.alias("x"), rk.alias("y"), ap.alias("size")),
        F.struct(F.lit("avg_points_vs_opr").alias("series"), ap.alias("x"), opr.alias("y"), opr.alias("size")),
        F.struct(F.lit("rank_vs_opr").alias("series"), rk.alias("x"), opr.alias("y"), opr.alias("size")),
    )
    return rwr.select("event_id", "team_id", "ranking_id", F.col("team_name").alias("label"),
                      F.inline(series)).select(
        "event_id", "series", "team_id", "ranking_id", "label", "x", "y", "size")


def ranking_summary(rankings: DataFrame) -> DataFrame:
    """Totals and plain means of wins, losses, wp, ap, sp per (team_id, team_name)."""
    stats = ["wins", "losses", "wp", "ap", "sp"]
    agg = rankings.groupBy("team_id", "team_name").agg(
        *[F.sum(c).cast("bigint").alias(f"total_{c}") for c in stats],
        *[F.avg(c).alias(f"avg_{c}") for c in stats])
    return agg.orderBy(F.desc_nulls_last("total_wp"), F.asc_nulls_last("team_id"), F.asc_nulls_last("team_name"))


def match_schedule(matches: DataFrame) -> DataFrame:
    """Each event's matches in playing order (round, match number, id)."""
    cols = ["event_id", "id", "round", "matchnum", "name", "field", "red_0_name", "red_1_name",
            "red_score", "blue_0_name", "blue_1_name", "blue_score"]
    order = [F.col("round").asc_nulls_last(), F.col("matchnum").asc_nulls_last(), F.col("id").asc_nulls_last()]
    return sequence_number(matches.select(*cols), ["event_id"], order, "seq").select(*cols, "seq")


def event_standings(rankings: DataFrame) -> DataFrame:
    cols = ["id", "event_id", "division_id", "team_name", "rank", "wins", "losses", "ties", "wp", "ap",
            "sp", "high_score", "average_points", "total_points"]
    w = Window.partitionBy("event_id", "division_id").orderBy(F.col("rank").asc_nulls_last(), F.col("id"))
    return rankings.select(*cols, F.row_number().over(w).cast("bigint").alias("seq"))


def event_labels(events: DataFrame) -> DataFrame:
    """Display label 'MM/dd/yyyy name' and newest-first position of every stored event."""
    base = events.select("id", "name", "start", event_label(F.col("start"), F.col("name")).alias("label"))
    order = [F.col("start").desc_nulls_last(), F.col("id").asc_nulls_last()]
    return sequence_number(base, [], order, "position").select("id", "name", "start", "label", "position")


def event_matches(matches: DataFrame, event_id: int) -> DataFrame:
    return matches.where(F.col("event_id") == F.lit(event_id))


def formatted_tables(events: DataFrame, matches: DataFrame) -> DataFrame:
    def fmt(df, name, t1, t2):
        return df.select(F.lit(name).alias("table_name"), "id",
                         F.format_string("%d", F.col("id")).alias("id_text"),
                         display_time(F.col(t1)).alias("time_1_text"),
                         display_time(F.col(t2)).alias("time_2_text"))
    return fmt(events, "stored_events", "start", "end").unionByName(
        fmt(matches, "stored_matches", "started", "updated_at"))


def event_match_stats(matches: DataFrame) -> DataFrame:
    """Per event: match rows, played matches, distinct teams, mean played alliance score."""
    p = played(matches)
    per = matches.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.when(p, 1).otherwise(0)).cast("bigint").alias("played"),
        (F.sum(F.when(p, F.col("red_score") + F.col("blue_score"))) /
         (2 * F.sum(F.when(p, 1)))).alias("mean_alliance_score"))
    teams = participants(matches).groupBy("event_id").agg(F.count(F.lit(1)).alias("teams"))
    return per.join(teams, "event_id", "left")


def event_overview(events: DataFrame, matches: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row per stored event: label, size, play, mean score and its best stored team by OPR."""
    stats = event_match_stats(matches)
    # The leaderboard's first place: highest OPR, then smallest team id; a max_by combines map-side.
    best = F.max_by(F.struct("team_id", "opr"), F.struct(F.col("opr"), -F.col("team_id")))
    top = (labelled.groupBy("event_id").agg(best.alias("b"))
           .select("event_id", F.col("b.team_id").alias("top_team_id"), F.col("b.opr").alias("top_opr")))
    e = events.select("id", event_label(F.col("start"), F.col("name")).alias("label"))
    j = (e.join(stats.withColumnRenamed("event_id", "id"), "id", "left")
         .join(top.withColumnRenamed("event_id", "id"), "id", "left"))
    return j.select("id", "label", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
                    F.coalesce("played", F.lit(0)).cast("bigint").alias("played"),
                    F.coalesce("teams", F.lit(0)).cast("bigint").alias("teams"),
                    "mean_alliance_score", "top_team_id", "top_opr")


def event_completeness(events: DataFrame, matches: DataFrame, rankings: DataFrame) -> DataFrame:
    p = played(matches)
    m = matches.groupBy("event_id").agg(F.count(F.lit(1)).alias("n_matches"),
                                        F.sum(F.when(p, 1).otherwise(0)).cast("bigint").alias("n_scored"))
    r = rankings.groupBy("event_id").agg(F.count(F.lit(1)).alias("n_rankings"))
    j = (events.select("id", "awards_finalized")
         .join(m.withColumnRenamed("event_id", "id"), "id", "left")
         .join(r.withColumnRenamed("event_id", "id"), "id", "left")
         .fillna(0, ["n_matches", "n_scored", "n_rankings"]))
    return j.select("id", "n_matches", "n_scored", "n_rankings",
                    ((F.col("n_matches") > 0) & (F.col("n_scored") == F.col("n_matches"))).alias("matches_complete"),
                    (F.coalesce(F.col("awards_finalized"), F.lit(False)) & (F.col("n_rankings") > 0))
                    .alias("rankings_complete"))


def referential_orphans(events: DataFrame, teams: DataFrame, matches: DataFrame,
                        rankings: DataFrame) -> DataFrame:
    """Non-null references from matches and rankings to events or teams that are not stored."""
    ev = events.select(F.col("id").alias("missing_id")).distinct()
    tm = teams.select(F.col("id").alias("missing_id")).distinct()
    slots = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_id"))
                      for c in ["red_0_id", "red_1_id", "blue_0_id", "blue_1_id"]])
    refs_team = (matches.select(F.lit("stored_matches").alias("table_name"), F.col("id").alias("row_id"),
                                F.inline(slots))
                 .unionByName(rankings.select(F.lit("stored_rankings").alias("table_name"),
                                              F.col("id").alias("row_id"), F.lit("team_id").alias("column_name"),
                                              F.col("team_id").alias("missing_id"))))
    refs_event = (matches.select(F.lit("stored_matches").alias("table_name"), F.col("id").alias("row_id"),
                                 F.lit("event_id").alias("column_name"), F.col("event_id").alias("missing_id"))
                  .unionByName(rankings.select(F.lit("stored_rankings").alias("table_name"),
                                               F.col("id").alias("row_id"), F.lit("event_id").alias("column_name"),
                                               F.col("event_id").alias("missing_id"))))
    a = refs_team.where(F.col("missing_id").isNotNull()).join(tm, "missing_id", "left_anti")
    b = refs_event.where(F.col("missing_id").isNotNull()).join(ev, "missing_id", "left_anti")
    return a.unionByName(b).select("table_name", "row_id", "column_name", "missing_id")


def region_season_summary(teams: DataFrame, matches: DataFrame, rankings: DataFrame) -> DataFrame:
    t = teams.select(F.col("id").alias("team_id"), "region")
    slot_rows = (matches.select(F.col("id").alias("match_id"),
                                F.explode(F.array("red_0_id", "red_1_id", "blue_0_id", "blue_1_id")).alias("team_id"))
                 .where(F.col("team_id").isNotNull()))
    active = slot_rows.select("team_id").distinct().withColumn("active", F.lit(1))
    per_region = (t.join(active, "team_id", "left").groupBy("region")
                  .agg(F.count(F.lit(1)).alias("teams"),
                       F.sum(F.coalesce("active", F.lit(0))).cast("bigint").alias("active_teams")))
    m = (slot_rows.join(t, "team_id").select("region", "match_id").distinct()
         .groupBy("region").agg(F.count(F.lit(1)).alias("matches")))
    w = (rankings.select("team_id", "wins").join(t, "team_id").groupBy("region")
         .agg(F.avg("wins").alias("mean_wins")))

    def ns(left, right):
        r = right.withColumnRenamed("region", "_r")
        return left.join(r, left["region"].eqNullSafe(r["_r"]), "left").drop("_r")
    out = ns(ns(per_region, m), w)
    return out.select("region", "teams", "active_teams",
                      F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"), "mean_wins")


def team_rating_history(ratings: DataFrame, events: DataFrame) -> DataFrame:
    e = events.select(F.col("id").alias("event_id"), "start")
    r = ratings.where(F.col("team_id").isNotNull()).join(e, "event_id", "left")
    w = Window.partitionBy("team_id").orderBy(F.col("start").asc_nulls_last(), F.col("event_id").asc_nulls_last())
    prev = F.lag("opr").over(w)
    return r.select("team_id", "event_id", "start", "opr", "ccwm", "dpr", prev.alias("prev_opr")) \
        .withColumn("opr_change", F.col("opr") - F.col("prev_opr"))


def top_teams_by_region(ratings: DataFrame, teams: DataFrame, k: int = 10) -> DataFrame:
    per_team = (ratings.where(F.col("team_id").isNotNull()).groupBy("team_id")
                .agg(F.avg("opr").alias("season_opr"), F.count(F.lit(1)).alias("events")))
    t = teams.select(F.col("id").alias("team_id"), "number", "region")
    j = per_team.join(t, "team_id")
    ranked = top_k_per_group(j, ["region"], [F.desc("season_opr"), F.asc("team_id")], k, "place", "team_id")
    return ranked.select("region", "place", "team_id", "number", "season_opr", "events")


def season_leaderboard(pooled: DataFrame, teams: DataFrame) -> DataFrame:
    t = teams.select(F.col("id").alias("team_id"), "number", "team_name")
    j = pooled.join(t, "team_id").select("team_id", "number", "team_name", "opr", "ccwm", "dpr")
    return sequence_number(j, [], [F.desc("opr"), F.asc("team_id")], "place")


def high_score_leaders(matches: DataFrame, k: int = 20) -> DataFrame:
    """Alliance scores ranked best first (ties share a rank), keeping every row ranked k or better.

    Ranks come from a histogram of distinct scores, so only the histogram is
    ordered globally; alliance rows are filtered against a score threshold.
    """
    a = alliance_rows(matches.where(played(matches)))
    hist = a.groupBy("score").agg(F.count(F.lit(1)).alias("c"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (hist.withColumn("rank", (F.lit(1) + F.coalesce(F.sum("c").over(higher), F.lit(0))).cast("bigint"))
             .where(F.col("rank") <= k).select("score", "rank"))
    return a.join(F.broadcast(ranks), "score").select(
        "match_id", "color", "event_id", "score", "rank",
        F.col("slot_0").alias("team_0_id"), F.col("slot_1").alias("team_1_id"))


def weekly_score_trend(matches: DataFrame) -> DataFrame:
    m = matches.where(played(matches) & F.col("scheduled").isNotNull())
    week = F.to_date(F.date_trunc("week", F.col("scheduled")))
    return (m.groupBy(week.alias("week_start"))
            .agg(F.count(F.lit(1)).alias("matches"),
                 (F.sum(F.col("red_score") + F.col("blue_score")) / (2 * F.count(F.lit(1)))).alias("mean_alliance_score"),
                 F.avg(F.abs(F.col("red_score") - F.col("blue_score"))).alias("mean_abs_margin")))


def approx_score_quantiles(matches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of each event's alliance scores from a mergeable sketch."""
    a = alliance_rows(matches.where(played(matches)))
    q = a.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", [0.5, 0.9], accuracy).alias("q"))
    return q.select("event_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_distinct_teams(matches: DataFrame, lg_k: int = 12) -> DataFrame:
    """Distinct teams per event from an HLL sketch (exact coupon lists at small counts)."""
    slots = (matches.select("event_id", F.explode(F.array("red_0_id", "red_1_id", "blue_0_id", "blue_1_id")).alias("t"))
             .where(F.col("t").isNotNull()))
    return (slots.groupBy("event_id").agg(F.hll_sketch_agg("t", lg_k).alias("s"))
            .select("event_id", F.hll_sketch_estimate("s").cast("bigint").alias("teams")))
