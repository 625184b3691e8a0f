"""What ratings say about coming matches, schedules and a team's season."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scoutbook.functions.columns import team_label
from scoutbook.operators.alliances import alliance_incidence, participants, played, team_match_history
from scoutbook.operators.ratings import solve_by_group

DAY_MICROS = 86_400_000_000


def match_forecast(matches: DataFrame, played_ratings: DataFrame) -> DataFrame:
    """Expected scores of matches still to be played: the summed OPR of each alliance's members.

    played_ratings are fitted on played matches only.  An empty slot counts as the event's phantom
    team; an alliance with an unrated member has no forecast.
    """
    coming = matches.where(~F.coalesce("scored", F.lit(False)))
    members = alliance_incidence(coming).select(
        "match_id", "event_id", "color", F.col("team_id").isNull().alias("phantom"),
        F.coalesce("team_id", F.lit(0)).alias("team"))
    rated = played_ratings.select("event_id", F.col("team_id").isNull().alias("phantom"),
                                  F.coalesce("team_id", F.lit(0)).alias("team"), "opr")

    def expected(color: str) -> Column:
        own = F.col("color") == color
        return F.when(F.count_if(own & F.col("opr").isNull()) == 0, F.sum(F.when(own, F.col("opr"))))

    return (members.join(rated, ["event_id", "phantom", "team"], "left").groupBy("match_id", "event_id")
            .agg(expected("red").alias("expected_red"), expected("blue").alias("expected_blue"))
            .withColumn("expected_margin", F.col("expected_red") - F.col("expected_blue")))


def qualification_days(matches: DataFrame, events: DataFrame) -> DataFrame:
    """Played qualification matches with their day and their event's last day.

    Days are whole 24-hour periods since the event's start, which is local midnight of its first
    day; where no start is stored, UTC dates.
    """
    m = matches.where(played(matches) & (F.col("round") == 2)
                      & F.col("event_id").isNotNull() & F.col("scheduled").isNotNull())
    starts = events.select(F.col("id").alias("event_id"), F.col("start").alias("event_start"))
    since = F.coalesce(F.unix_micros("event_start"), F.lit(0))
    m = m.join(starts, "event_id", "left").withColumn(
        "day", F.floor((F.unix_micros("scheduled") - since) / F.lit(DAY_MICROS)))
    return m.join(m.groupBy("event_id").agg(F.max("day").alias("last_day")), "event_id")


def rating_stability(ratings: DataFrame, earlier: DataFrame) -> DataFrame:
    """OPR of each team at each event beside its OPR from an earlier fit, and the change."""
    before = earlier.select("event_id", "team_id", F.col("opr").alias("earlier_opr"))
    return (ratings.where(F.col("team_id").isNotNull()).select("event_id", "team_id", "opr")
            .join(before, ["event_id", "team_id"], "left")
            .withColumn("change", F.col("opr") - F.col("earlier_opr")))


def schedule_strength(matches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean OPR of each team's partners and opponents over its qualification schedule.

    A team met in several matches counts each time; unrated teams are left out of the means.
    """
    def side(color: str) -> Column:
        return F.array_compact(F.array_distinct(F.array(f"{color}_0_id", f"{color}_1_id")))

    m = matches.where((F.col("round") == 2) & F.col("event_id").isNotNull()).select(
        "event_id", side("red").alias("red"), side("blue").alias("blue"))
    m = m.select("event_id", "red", "blue", F.explode(F.array_union("red", "blue")).alias("team_id"))
    nobody = F.array().cast("array<bigint>")

    def met(if_red: str, if_blue: str) -> Column:
        return F.array_remove(F.array_union(
            F.when(F.array_contains("red", F.col("team_id")), F.col(if_red)).otherwise(nobody),
            F.when(F.array_contains("blue", F.col("team_id")), F.col(if_blue)).otherwise(nobody)), F.col("team_id"))

    # Each match also gives the team itself once, which counts its matches.
    roles = F.array(F.struct(F.lit("self").alias("role"), F.array("team_id").alias("others")),
                    F.struct(F.lit("partner").alias("role"), met("red", "blue").alias("others")),
                    F.struct(F.lit("opponent").alias("role"), met("blue", "red").alias("others")))
    meetings = (m.select("event_id", "team_id", F.inline(roles))
                .select("event_id", "team_id", "role", F.explode("others").alias("other"))
                .groupBy("event_id", "team_id", "role", "other").agg(F.count(F.lit(1)).alias("times")))
    opr = ratings.select("event_id", F.col("team_id").alias("other"), "opr")

    def mean_opr(role: str) -> Column:
        rated = (F.col("role") == role) & F.col("opr").isNotNull()
        return F.try_divide(F.sum(F.when(rated, F.col("times") * F.col("opr"))), F.sum(F.when(rated, F.col("times"))))

    return meetings.join(opr, ["event_id", "other"], "left").groupBy("event_id", "team_id").agg(
        F.sum(F.when(F.col("role") == "self", F.col("times"))).alias("matches"),
        mean_opr("partner").alias("partner_opr"), mean_opr("opponent").alias("opponent_opr"))


def team_overview(teams: DataFrame, matches: DataFrame, rankings: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per stored team: events, record, mean score, best official rank and best OPR."""
    attended = (participants(matches).where(F.col("event_id").isNotNull())
                .groupBy("team_id").agg(F.count(F.lit(1)).alias("events")))
    record = team_match_history(matches).where(F.col("result").isNotNull()).groupBy("team_id").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(F.col("result") == "win").alias("wins"),
        F.count_if(F.col("result") == "loss").alias("losses"), F.count_if(F.col("result") == "tie").alias("ties"),
        F.avg("score").alias("mean_score"))
    ranks = rankings.groupBy("team_id").agg(F.min("rank").alias("best_rank"))
    best = ratings.where(F.col("event_id").isNotNull()).groupBy("team_id").agg(F.max("opr").alias("best_opr"))
    out = teams.select(F.col("id").alias("team_id"), "number",
                       team_label(F.col("team_name"), F.col("organization")).alias("label"))
    for part in (attended, record, ranks, best):
        out = out.join(part, "team_id", "left")
    counts = ["events", "played", "wins", "losses", "ties"]
    return out.fillna(0, counts).select(F.col("team_id").alias("id"), "number", "label", *counts,
                                        "mean_score", "best_rank", "best_opr")


def team_rating_trend(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Slope of each team's event OPR against event start, in points a day.

    Events without a stored start give no point; the slope needs two different starts.
    """
    starts = events.where(F.col("start").isNotNull()).select(
        F.col("id").alias("event_id"), (F.unix_micros("start") / F.lit(DAY_MICROS)).alias("day"))
    points = ratings.where(F.col("team_id").isNotNull()).join(starts, "event_id", "left")
    return points.groupBy("team_id").agg(
        F.count("day").alias("events"),
        F.when(F.min("day") < F.max("day"), F.regr_slope("opr", "day")).alias("opr_per_day"))


def schedule_conflicts(matches: DataFrame, minutes: int) -> DataFrame:
    """Pairs of matches that need the same team, or the same field of an event, at overlapping times.

    A match takes `minutes` from its scheduled time.  Matches meet only within time slots of that length,
    and a pair is reported in the slot in which the later one starts, so exactly once.
    """
    length = minutes * 60 * 1_000_000
    slots = F.array_compact(F.array_distinct(F.array("red_0_id", "red_1_id", "blue_0_id", "blue_1_id")))
    needs = F.concat(F.transform(slots, lambda t: F.struct(F.lit("team").alias("kind"), t.alias("owner"), F.lit("").alias("place"))),
                     F.array(F.struct(F.lit("field").alias("kind"), F.col("event_id").alias("owner"), F.col("field").alias("place"))))
    start = F.unix_micros("scheduled")
    booked = (matches.select("id", start.alias("start"), F.inline(needs)).where("start is not null")
              .withColumn("slot", F.explode(F.sequence(F.floor(F.col("start") / length), F.floor((F.col("start") + length - 1) / length)))))
    same = ["kind", "owner", "place", "slot"]
    pairs = (booked.withColumnsRenamed({"id": "first_match", "start": "a"})
             .join(booked.withColumnsRenamed({"id": "second_match", "start": "b"}), same)
             .where(F.col("first_match") < F.col("second_match"))
             .withColumn("overlap", length - F.abs(F.col("a") - F.col("b")))
             .where((F.col("overlap") > 0) & (F.col("slot") == F.floor(F.greatest("a", "b") / length))))
    is_team = F.col("kind") == "team"
    return pairs.select("kind", F.when(is_team, F.col("owner")).alias("team_id"), F.when(~is_team, F.col("owner")).alias("event_id"),
                        F.when(~is_team, F.col("place")).alias("field"), "first_match", "second_match",
                        (F.col("overlap") / 1_000_000).alias("overlap_seconds")).distinct()


def alliance_selection(ratings: DataFrame, rankings: DataFrame) -> DataFrame:
    """Expected alliances of each division: in order of official rank, teams pick the free team with the highest OPR.

    A division's ranked and rated teams fit one task; picks follow from each other, so one task makes them all.
    """
    rated = ratings.where("team_id is not null and event_id is not null").select("event_id", "team_id", "opr")
    teams = (rankings.where("team_id is not null and rank is not null").groupBy("event_id", "division_id", "team_id")
             .agg(F.min("rank").alias("rank")).join(rated, ["event_id", "team_id"])
             .select("event_id", F.col("division_id").isNull().alias("none"), F.coalesce("division_id", F.lit(0)).alias("division"),
                     "team_id", "rank", "opr"))

    keys = ["event_id", "none", "division"]

    def pick(divisions: pd.DataFrame) -> pd.DataFrame:
        alliances = []
        for key, division in divisions.groupby(keys, sort=False):
            opr = dict(zip(division["team_id"].tolist(), division["opr"].tolist()))
            by_rank = [team for _, team in sorted(zip(division["rank"].tolist(), opr))]
            by_rating = iter(sorted(opr, key=lambda team: (-round(opr[team], 6), team)))
            taken, seed = set(), 0
            for captain in by_rank:
                if captain in taken:
                    continue
                taken.add(captain)
                partner = next((team for team in by_rating if team not in taken), None)
                if partner is None:
                    break
                taken.add(partner)
                seed += 1
                alliances.append((*key, seed, captain, partner, opr[captain] + opr[partner]))
        return pd.DataFrame(alliances, columns=schema.names)

    schema = T.StructType([*(teams.schema[k] for k in keys), *(T.StructField(c, T.LongType()) for c in ("seed", "captain_id", "partner_id")),
                           T.StructField("alliance_opr", T.DoubleType())])
    return solve_by_group(teams, keys, pick, schema).select(
        "event_id", F.when(~F.col("none"), F.col("division")).alias("division_id"), "seed", "captain_id", "partner_id", "alliance_opr")
