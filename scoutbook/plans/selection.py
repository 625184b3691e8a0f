"""Selections over landed listings: events by region, date or id, and their teams, matches, rankings.

Every selection works on the current landed version of each record (see
``operators.versions``) and is expressed as filters and semi-joins, so the
listed-event set is never collected to the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutbook import schemas
from scoutbook.operators import flatten, versions

EVENT_COLS = schemas.columns(schemas.STORED_EVENTS)
TEAM_COLS = schemas.columns(schemas.STORED_TEAMS)
MATCH_COLS = schemas.columns(schemas.STORED_MATCHES)
RANKING_COLS = schemas.columns(schemas.STORED_RANKINGS)


def current_events(event_pages: DataFrame) -> DataFrame:
    """Latest landed version of every event id, with its region."""
    return versions.latest_landed(flatten.flatten_events(event_pages), EVENT_COLS + ["region"])


def current_teams(team_pages: DataFrame) -> DataFrame:
    return versions.latest_landed(flatten.flatten_teams(team_pages), TEAM_COLS)


def current_matches(match_pages: DataFrame) -> DataFrame:
    """Newest landed version of every match id (latest updated_at, then latest landing)."""
    return versions.latest_landed(flatten.flatten_matches(match_pages), MATCH_COLS, by_updated=True)


def current_rankings(ranking_pages: DataFrame) -> DataFrame:
    return versions.latest_landed(flatten.flatten_rankings(ranking_pages), RANKING_COLS)


def ts_literal(value) -> F.Column:
    """A timestamp literal for an instant; naive values and ISO text without offset are UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def events_in_region_since(events: DataFrame, region: str, since) -> DataFrame:
    """Events of one region (exact text) starting on or after `since`; region not output."""
    return events.where((F.col("region") == F.lit(region)) & (F.col("start") >= ts_literal(since))).select(*EVENT_COLS)


def events_between(events: DataFrame, lo, hi) -> DataFrame:
    """Events held entirely within [lo, hi], both bounds inclusive."""
    return events.where((F.col("start") >= ts_literal(lo)) & (F.col("end") <= ts_literal(hi))).select(*EVENT_COLS)


def events_by_ids(events: DataFrame, ids: DataFrame) -> DataFrame:
    """Events whose id is in a one-column id table (repeats in the table do not repeat rows)."""
    return events.join(ids.select(F.col(ids.columns[0]).alias("id")), "id", "left_semi").select(*EVENT_COLS)


def attendance(*match_tables: DataFrame) -> DataFrame:
    """(event_id, team_id) pairs from the slot columns of flat match tables."""
    out = None
    for m in match_tables:
        part = (m.select("event_id", F.explode(F.array(*schemas.SLOT_IDS)).alias("team_id"))
                .where(F.col("team_id").isNotNull() & F.col("event_id").isNotNull()))
        out = part if out is None else out.unionByName(part)
    return out


def teams_for_events(teams: DataFrame, listed: DataFrame, attend: DataFrame,
                     grades: list[str] | None = None) -> DataFrame:
    """Teams of the given grades attending any listed event."""
    grades = grades if grades is not None else ["High School"]
    att = attend.join(listed.select(F.col("id").alias("event_id")), "event_id", "left_semi")
    att = att.select(F.col("team_id").alias("id"))
    return teams.where(F.col("grade").isin(grades)).join(att, "id", "left_semi").select(*TEAM_COLS)


def children_for_events(children: DataFrame, listed: DataFrame, cols: list[str],
                        division: int | None = 1) -> DataFrame:
    """Matches or rankings of the listed events in one division (None: all divisions)."""
    out = children.join(listed.select(F.col("id").alias("event_id")), "event_id", "left_semi")
    if division is not None:
        out = out.where(F.col("division_id") == F.lit(division))
    return out.select(*cols)
