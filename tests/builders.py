"""Small hand-built inputs. All teams, events and scores here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from scoutbook import schemas

UTC = dt.timezone.utc


def match_row(mid, red, blue, rs, bs, event=1, scored=True, division=1, round_=2, **extra):
    d = {c: None for c in schemas.columns(schemas.STORED_MATCHES)}
    red = list(red) + [None] * (2 - len(red))
    blue = list(blue) + [None] * (2 - len(blue))
    d.update(id=mid, event_id=event, division_id=division, round=round_, scored=scored, red_score=rs,
             blue_score=bs, red_0_id=red[0], red_1_id=red[1], blue_0_id=blue[0], blue_1_id=blue[1])
    d.update(extra)
    return d


def matches_df(spark, rows):
    return spark.createDataFrame(rows, schemas.STORED_MATCHES)


def match_record(mid, alliances, event=1, scored=True, updated="2026-04-01T10:00:00-05:00",
                 scheduled="2026-04-01T09:00:00-05:00", division=1):
    """alliances: list of (color, score, [team ids])."""
    return {
        "id": mid, "round": 2, "instance": 1, "matchnum": mid, "scheduled": scheduled, "started": None,
        "field": "F1", "scored": scored, "name": f"Q{mid}", "updated_at": updated,
        "event": {"id": event, "code": "E"}, "division": {"id": division},
        "alliances": [{"color": c, "score": s, "teams": [{"team": {"id": t, "name": None if t is None else f"N{t}"}}
                                                         for t in teams]}
                      for c, s, teams in alliances],
    }


def page(page_id, records, landed_at, current=1, last=1, per_page=250, path="/matches"):
    n = len(records)
    meta = {"current_page": current, "first_page_url": None, "from": 1 if n else None, "last_page": last,
            "last_page_url": None, "next_page_url": None if current == last else f"{path}?page={current + 1}",
            "path": path, "per_page": per_page, "prev_page_url": None, "to": n if n else None, "total": n}
    return {"page_id": page_id, "landed_at": landed_at, "request_url": f"{path}?page={current}",
            "meta": meta, "data": records}


def pages_df(spark, listing, pages):
    return spark.createDataFrame(pages, schemas.page_schema(schemas.RECORDS[listing]))


def at(day, hour=0, minute=0):
    return dt.datetime(2026, 4, day, hour, minute, tzinfo=UTC)
