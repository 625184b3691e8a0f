"""Landed pages to flat records.

Each page row carries ``data[]``; ``posexplode`` turns it into one row per
record with its 0-based position, keeping the page's id and landing time so
later merges can order versions.  Flattening is narrow (no shuffle): it runs
inside the scan's stage, and only the struct fields a job selects are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutbook import schemas
from scoutbook.functions.columns import parse_instant

def explode_records(pages: DataFrame) -> DataFrame:
    """One row per element of data[]: page_id, position, landed_at, page_number, r (the record)."""
    return pages.select(
        "page_id", "landed_at", F.col("meta.current_page").alias("page_number"),
        F.posexplode("data").alias("position", "r"),
    )


def page_records(pages_by_listing: dict[str, DataFrame]) -> DataFrame:
    """Every landed record of every listing with where it came from; no page cap."""
    out = None
    for listing, pages in pages_by_listing.items():
        part = explode_records(pages).select(
            F.lit(listing).alias("listing"), "page_id", "landed_at", "page_number",
            F.col("position").cast("int").alias("position"), F.col("r.id").alias("record_id"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def flatten_events(pages: DataFrame) -> DataFrame:
    r = F.col("r")
    return explode_records(pages).select(
        "page_id", F.col("position").cast("int").alias("position"), "landed_at",
        r.id.alias("id"), r.sku.alias("sku"), r["name"].alias("name"),
        parse_instant(r.start).alias("start"), parse_instant(r["end"]).alias("end"),
        r.level.alias("level"), r.ongoing.alias("ongoing"),
        r.awards_finalized.alias("awards_finalized"), r.season.id.alias("season_id"),
        r.program.id.alias("program_id"), r.location.region.alias("region"),
    )


def flatten_teams(pages: DataFrame) -> DataFrame:
    r = F.col("r")
    return explode_records(pages).select(
        "page_id", F.col("position").cast("int").alias("position"), "landed_at",
        r.id.alias("id"), r.number.alias("number"), r.team_name.alias("team_name"),
        r.robot_name.alias("robot_name"), r.organization.alias("organization"),
        r.registered.alias("registered"), r.grade.alias("grade"),
        r.location.region.alias("region"), r.location.postcode.alias("postcode"),
        r.location.city.alias("city"), r.program.id.alias("program_id"),
    )


def _alliance(color: str):
    # First alliance of that exact colour, wherever it sits in the array.
    return F.get(F.filter(F.col("r.alliances"), lambda a: a.color == F.lit(color)), 0)


def match_record_columns(r) -> list:
    """Flat stored_matches columns from a match record struct column."""
    cols = [
        r.id.alias("id"), r["round"].alias("round"), r.instance.alias("instance"),
        r.matchnum.alias("matchnum"), parse_instant(r.scheduled).alias("scheduled"),
        parse_instant(r.started).alias("started"), r.field.alias("field"),
        r.scored.alias("scored"), r["name"].alias("name"),
        parse_instant(r.updated_at).alias("updated_at"), r.event.id.alias("event_id"),
        r.event.code.alias("event_code"), r.division.id.alias("division_id"),
    ]
    red, blue = _alliance("red"), _alliance("blue")
    cols += [red.score.alias("red_score"), blue.score.alias("blue_score")]
    for color, a in (("red", red), ("blue", blue)):
        for i in (0, 1):
            t = F.get(a.teams, i).team
            cols += [t.id.alias(f"{color}_{i}_id"), t["name"].alias(f"{color}_{i}_name")]
    return cols


def flatten_match_records(records: DataFrame) -> DataFrame:
    """Exploded match records with alliances pivoted to red/blue slot columns by colour and position."""
    return records.select(
        "page_id", F.col("position").cast("int").alias("position"), "landed_at",
        *match_record_columns(F.col("r")),
    )


def flatten_matches(pages: DataFrame) -> DataFrame:
    return flatten_match_records(explode_records(pages))


def flatten_rankings(pages: DataFrame) -> DataFrame:
    r = F.col("r")
    return explode_records(pages).select(
        "page_id", F.col("position").cast("int").alias("position"), "landed_at",
        r.id.alias("id"), r["rank"].alias("rank"), r.wins.alias("wins"),
        r.losses.alias("losses"), r.ties.alias("ties"), r.wp.alias("wp"), r.ap.alias("ap"),
        r.sp.alias("sp"), r.high_score.alias("high_score"),
        r.average_points.cast("double").alias("average_points"),
        r.total_points.alias("total_points"), r.event.id.alias("event_id"),
        r.event["name"].alias("event_name"), r.event.code.alias("event_code"),
        r.division.id.alias("division_id"), r.team.id.alias("team_id"),
        r.team["name"].alias("team_name"), r.team.code.alias("team_code"),
    )


FLATTENERS = {
    "events": flatten_events,
    "teams": flatten_teams,
    "matches": flatten_matches,
    "rankings": flatten_rankings,
}


def conform(df: DataFrame, target: "schemas.T.StructType") -> DataFrame:
    """Exactly the target's columns in its order: absent ones as typed nulls, extra ones dropped."""
    have = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target.fields
    ])
