"""What was known when: versions of matches with their validity, and teams' form before each match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutbook import schemas
from scoutbook.operators.alliances import played
from scoutbook.operators.versions import pick_current, tag_landed, tag_stored

MATCH_COLS = schemas.columns(schemas.STORED_MATCHES)


def match_versions(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Every version of every match, with `valid_to`: the time of its next version, null for the newest.

    A version holds from its updated_at until valid_to; one without updated_at from the beginning.  Rows
    that share id and updated_at are one version, chosen as in a merge.
    """
    both = tag_stored(stored.select(*MATCH_COLS)).unionByName(
        tag_landed(landed.select(*MATCH_COLS, "landed_at", "page_id", "position")))
    each = pick_current(both, MATCH_COLS, by_updated=False, keys=["id", "updated_at"])
    later = Window.partitionBy("id").orderBy(F.col("updated_at").asc_nulls_first())  # a match has few versions
    return each.select(*MATCH_COLS, F.lead("updated_at").over(later).alias("valid_to"))


def matches_at(versions: DataFrame, moment: Column) -> DataFrame:
    """The matches as they were at a moment, from match_versions."""
    begun = F.col("updated_at").isNull() | (F.col("updated_at") <= moment)
    return versions.where(begun & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))).drop("valid_to")


def pre_match_form(matches: DataFrame, rankings: DataFrame) -> DataFrame:
    """Each team's season so far when it goes into each match, one row for each match, colour and team.

    rankings: landed ranking records with landed_at, page_id and position.  Only matches and rankings
    before the match's time count; a match without time has no form.  Matches and rankings of a team lie
    on one time line, which a single window follows, so no task sorts more than one team's season.
    """
    sides = F.array(*[F.struct(F.lit(a).alias("color"), F.col(f"{a}_score").alias("own"), F.col(f"{b}_score").alias("other"),
                               F.array_compact(F.array_distinct(F.array(f"{a}_0_id", f"{a}_1_id"))).alias("teams"))
                      for a, b in (("red", "blue"), ("blue", "red"))])
    at = F.coalesce("started", "scheduled")
    games = (matches.select(F.col("id").alias("match_id"), "event_id", at.alias("at"),
                            (played(matches) & at.isNotNull()).alias("counts"), F.inline(sides))
             .select("match_id", "color", F.explode("teams").alias("team_id"), "event_id", "at", "counts", "own", "other"))
    known = F.struct("landed_at", "page_id", "position", "rank", "event_id")
    line = games.unionByName(rankings.where("team_id is not null").select(
        "team_id", F.col("landed_at").alias("at"), known.alias("known")), allowMissingColumns=True)
    before = Window.partitionBy("team_id").orderBy(F.unix_micros("at")).rangeBetween(Window.unboundedPreceding, -1)

    def number(condition: Column) -> Column:
        return F.when(F.col("at").isNull(), 0).otherwise(F.count(F.when(F.col("counts") & condition, 1)).over(before))

    def value(found: Column) -> Column:
        return F.when(F.col("at").isNotNull(), found.over(before))

    last = value(F.max("known"))
    return line.select(
        "match_id", "color", "team_id", "event_id", number(F.lit(True)).alias("played"),
        number(F.col("own") > F.col("other")).alias("wins"), number(F.col("own") == F.col("other")).alias("ties"),
        value(F.avg(F.when(F.col("counts"), F.col("own")))).alias("mean_score"),
        last["rank"].alias("last_rank"), last["event_id"].alias("last_rank_event_id")).where("match_id is not null")
