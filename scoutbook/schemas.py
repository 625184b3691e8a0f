"""Declared schemas of the landed page tables and of the stored tables.

Nothing is inferred: every read goes through one of these schemas, so a
malformed or partial file cannot change the column types of a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
B = T.BooleanType()
D = T.DoubleType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PAGE_META = _struct(
    ("current_page", L), ("first_page_url", S), ("from", L), ("last_page", L),
    ("last_page_url", S), ("next_page_url", S), ("path", S), ("per_page", L),
    ("prev_page_url", S), ("to", L), ("total", L),
)

ID_ONLY = _struct(("id", L))
ID_NAME_CODE = _struct(("id", L), ("name", S), ("code", S))

EVENT_RECORD = _struct(
    ("id", L), ("sku", S), ("name", S), ("start", S), ("end", S), ("level", S),
    ("ongoing", B), ("awards_finalized", B), ("season", ID_ONLY), ("program", ID_ONLY),
    ("location", _struct(("region", S))),
)

TEAM_RECORD = _struct(
    ("id", L), ("number", S), ("team_name", S), ("robot_name", S), ("organization", S),
    ("location", _struct(
        ("venue", S), ("address_1", S), ("address_2", S), ("city", S), ("region", S),
        ("postcode", S), ("country", S), ("coordinates", _struct(("lat", D), ("lon", D))),
    )),
    ("registered", B), ("program", ID_NAME_CODE), ("grade", S),
)

ALLIANCE = _struct(
    ("color", S), ("score", L),
    ("teams", T.ArrayType(_struct(("team", _struct(("id", L), ("name", S)))), True)),
)

MATCH_RECORD = _struct(
    ("id", L), ("round", L), ("instance", L), ("matchnum", L), ("scheduled", S),
    ("started", S), ("field", S), ("scored", B), ("name", S), ("updated_at", S),
    ("event", _struct(("id", L), ("code", S))), ("division", ID_ONLY),
    ("alliances", T.ArrayType(ALLIANCE, True)),
)

RANKING_RECORD = _struct(
    ("id", L), ("event", ID_NAME_CODE), ("division", ID_NAME_CODE), ("rank", L),
    ("team", ID_NAME_CODE), ("wins", L), ("losses", L), ("ties", L), ("wp", L), ("ap", L),
    ("sp", L), ("high_score", L), ("average_points", D), ("total_points", L),
)

RECORDS = {
    "events": EVENT_RECORD,
    "teams": TEAM_RECORD,
    "matches": MATCH_RECORD,
    "rankings": RANKING_RECORD,
}


def page_schema(record: T.StructType) -> T.StructType:
    """Envelope of one landed page: landing columns, `meta` and `data[]`."""
    return _struct(
        ("page_id", L), ("landed_at", TS), ("request_url", S), ("meta", PAGE_META),
        ("data", T.ArrayType(record, True)),
    )


PAGE_TABLES = {
    "events": "event_pages",
    "teams": "team_pages",
    "matches": "match_pages",
    "rankings": "ranking_pages",
}

STORED_EVENTS = _struct(
    ("id", L), ("sku", S), ("name", S), ("start", TS), ("end", TS), ("level", S),
    ("ongoing", B), ("awards_finalized", B), ("season_id", L), ("program_id", L),
)

STORED_TEAMS = _struct(
    ("id", L), ("number", S), ("team_name", S), ("robot_name", S), ("organization", S),
    ("registered", B), ("grade", S), ("region", S), ("postcode", S), ("city", S),
    ("program_id", L),
)

SLOTS = ["red_0", "red_1", "blue_0", "blue_1"]
SLOT_IDS = [f"{s}_id" for s in SLOTS]

STORED_MATCHES = _struct(
    ("id", L), ("round", L), ("instance", L), ("matchnum", L), ("scheduled", TS),
    ("started", TS), ("field", S), ("scored", B), ("name", S), ("updated_at", TS),
    ("event_id", L), ("event_code", S), ("division_id", L), ("red_score", L),
    ("blue_score", L), ("red_0_id", L), ("red_0_name", S), ("red_1_id", L),
    ("red_1_name", S), ("blue_0_id", L), ("blue_0_name", S), ("blue_1_id", L),
    ("blue_1_name", S),
)

STORED_RANKINGS = _struct(
    ("id", L), ("rank", L), ("wins", L), ("losses", L), ("ties", L), ("wp", L), ("ap", L),
    ("sp", L), ("high_score", L), ("average_points", D), ("total_points", L),
    ("event_id", L), ("event_name", S), ("event_code", S), ("division_id", L),
    ("team_id", L), ("team_name", S), ("team_code", S),
)

STORED = {
    "stored_events": STORED_EVENTS,
    "stored_teams": STORED_TEAMS,
    "stored_matches": STORED_MATCHES,
    "stored_rankings": STORED_RANKINGS,
}

# Landing provenance carried by every flattened record.
PROVENANCE = _struct(("page_id", L), ("position", T.IntegerType()), ("landed_at", TS))


def columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
