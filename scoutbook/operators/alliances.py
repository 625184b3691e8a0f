"""Alliance-level views of matches.

Every match has two alliances, red and blue.  ``alliance_rows`` turns one
match row into its two alliance rows with a generator (``inline``), which is
a narrow, codegen-friendly projection: no shuffle, no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def played(matches: DataFrame) -> Column:
    """A played match: scored and both scores present."""
    return (F.col("scored") == F.lit(True)) & F.col("red_score").isNotNull() & F.col("blue_score").isNotNull()


def alliance_rows(matches: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Two rows per match: color, score, opponent_score, slot_0, slot_1 (+ kept columns)."""
    keep = keep or []
    sides = F.array(
        F.struct(F.lit("red").alias("color"), F.col("red_score").alias("score"),
                 F.col("blue_score").alias("opponent_score"),
                 F.col("red_0_id").alias("slot_0"), F.col("red_1_id").alias("slot_1")),
        F.struct(F.lit("blue").alias("color"), F.col("blue_score").alias("score"),
                 F.col("red_score").alias("opponent_score"),
                 F.col("blue_0_id").alias("slot_0"), F.col("blue_1_id").alias("slot_1")),
    )
    return matches.select(F.col("id").alias("match_id"), "event_id", *keep, F.inline(sides))


def alliance_incidence(matches: DataFrame) -> DataFrame:
    """Member teams of each alliance; a team in both slots once, a null slot as one null member."""
    a = alliance_rows(matches)
    return a.select("match_id", "event_id", "color",
                    F.explode(F.array_distinct(F.array("slot_0", "slot_1"))).alias("team_id"))


def alliance_scores(matches: DataFrame) -> DataFrame:
    a = alliance_rows(matches)
    return a.select("match_id", "event_id", "color", "score", "opponent_score",
                    (F.col("score") - F.col("opponent_score")).alias("margin"))


def participants(matches: DataFrame) -> DataFrame:
    """Distinct (event_id, team_id) over the four slots, whatever the scores."""
    slots = F.array("red_0_id", "red_1_id", "blue_0_id", "blue_1_id")
    return (matches.select("event_id", F.explode(slots).alias("team_id"))
            .where(F.col("team_id").isNotNull()).distinct())


def _result(score: Column, opp: Column, ok: Column) -> Column:
    # ok may be null (unknown scored flag): then there is no result.
    return (F.when(ok & (score > opp), "win").when(ok & (score < opp), "loss")
            .when(ok, "tie"))


def team_match_history(matches: DataFrame) -> DataFrame:
    """One row per team per match it played in, with partner, scores and result."""
    a = alliance_rows(matches, keep=["scored"])
    ok = (F.col("scored") == F.lit(True)) & F.col("score").isNotNull() & F.col("opponent_score").isNotNull()
    mates = F.array(
        F.struct(F.col("slot_0").alias("team_id"), F.col("slot_1").alias("other"), F.lit(False).alias("second")),
        F.struct(F.col("slot_1").alias("team_id"), F.col("slot_0").alias("other"), F.lit(True).alias("second")),
    )
    # A team in both slots of an alliance is listed once (from slot 0); no shuffle needed.
    rows = (a.select("*", F.inline(mates))
            .where(F.col("team_id").isNotNull()
                   & ~(F.col("second") & F.col("slot_0").eqNullSafe(F.col("slot_1")))))
    partner = F.when(F.col("other").isNotNull() & (F.col("other") != F.col("team_id")), F.col("other"))
    return rows.select(
        "team_id", "match_id", "event_id", "color", partner.alias("partner_id"),
        "score", "opponent_score", _result(F.col("score"), F.col("opponent_score"), ok).alias("result"),
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Meetings and results of every pair of teams on opposite alliances of played matches."""
    m = matches.where(played(matches)).select(
        "id", "red_score", "blue_score",
        F.array_distinct(F.filter(F.array("red_0_id", "red_1_id"), lambda x: x.isNotNull())).alias("red"),
        F.array_distinct(F.filter(F.array("blue_0_id", "blue_1_id"), lambda x: x.isNotNull())).alias("blue"),
    )
    pairs = (m.select("id", "red_score", "blue_score", F.explode("red").alias("r"), "blue")
             .select("id", "red_score", "blue_score", "r", F.explode("blue").alias("b"))
             .where(F.col("r") != F.col("b")))
    lo_is_red = F.col("r") < F.col("b")
    lo_score = F.when(lo_is_red, F.col("red_score")).otherwise(F.col("blue_score"))
    hi_score = F.when(lo_is_red, F.col("blue_score")).otherwise(F.col("red_score"))
    p = pairs.select(
        "id", F.least("r", "b").alias("team_a"), F.greatest("r", "b").alias("team_b"),
        lo_score.alias("sa"), hi_score.alias("sb"),
    )
    # A pair met once per match, even if a team is listed on both alliances.
    p = p.groupBy("id", "team_a", "team_b").agg(F.min(F.struct("sa", "sb")).alias("s"))
    return p.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.sum(F.when(F.col("s.sa") > F.col("s.sb"), 1).otherwise(0)).cast("bigint").alias("a_wins"),
        F.sum(F.when(F.col("s.sa") < F.col("s.sb"), 1).otherwise(0)).cast("bigint").alias("b_wins"),
        F.sum(F.when(F.col("s.sa") == F.col("s.sb"), 1).otherwise(0)).cast("bigint").alias("ties"),
    )


def partner_stats(matches: DataFrame) -> DataFrame:
    """How every pair of alliance partners did together in played matches."""
    a = alliance_rows(matches.where(played(matches)))
    pairs = a.where(F.col("slot_0").isNotNull() & F.col("slot_1").isNotNull()
                    & (F.col("slot_0") != F.col("slot_1")))
    return (pairs.select(F.least("slot_0", "slot_1").alias("team_a"),
                         F.greatest("slot_0", "slot_1").alias("team_b"), "score", "opponent_score")
            .groupBy("team_a", "team_b")
            .agg(F.count(F.lit(1)).alias("matches"),
                 F.sum(F.when(F.col("score") > F.col("opponent_score"), 1).otherwise(0))
                 .cast("bigint").alias("wins"),
                 F.avg("score").alias("mean_score")))
