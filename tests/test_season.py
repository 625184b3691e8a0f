"""Forecasts, schedules, trends and drift against plain Python over the same rows."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from scoutbook import jobs, schemas
from scoutbook.operators.ratings import solve_ratings
from scoutbook.operators.season import schedule_conflicts
from scoutbook.sources import tables
from tests.builders import UTC, match_row, matches_df
from tests.compare import data_dir


def number(x):
    return None if pd.isna(x) else int(x)


def opr_by_pinv(rows):
    """{(event, team or None): OPR} by a dense pseudo-inverse for each event."""
    equations = defaultdict(list)
    for m in rows:
        if not (pd.isna(m.red_score) or pd.isna(m.blue_score)):
            for c in ("red", "blue"):
                members = {number(getattr(m, f"{c}_0_id")), number(getattr(m, f"{c}_1_id"))}
                equations[number(m.event_id)].append((members, getattr(m, f"{c}_score")))
    out = {}
    for event, eqs in equations.items():
        teams = sorted(set().union(*(e[0] for e in eqs)), key=str)
        a = np.array([[t in members for t in teams] for members, _ in eqs], float)
        for t, x in zip(teams, np.linalg.pinv(a) @ np.array([s for _, s in eqs], float)):
            out[event, t] = x
    return out


def same(a, b):
    return (pd.isna(a) and (b is None or pd.isna(b))) or abs(a - b) <= 1e-6 * max(1, abs(b))


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def season(request, spark):
    root = data_dir(request.param)
    read = {k: tables.read_table(spark, root, f"stored_{k}").toPandas() for k in ("events", "matches", "teams", "rankings")}
    return root, read, list(read["matches"].itertuples())


def is_played(m):
    return m.scored is True and not pd.isna(m.red_score) and not pd.isna(m.blue_score)


def test_match_forecast(spark, season):
    root, _, rows = season
    opr = opr_by_pinv([m for m in rows if is_played(m)])
    got = {g.match_id: g for g in jobs.match_forecast(spark, root).toPandas().itertuples()}
    coming = [m for m in rows if m.scored is not True]
    assert set(got) == {m.id for m in coming}
    for m in coming:
        want = []
        for c in ("red", "blue"):
            each = [opr.get((number(m.event_id), t)) for t in {number(getattr(m, f"{c}_0_id")), number(getattr(m, f"{c}_1_id"))}]
            want.append(None if None in each or pd.isna(m.event_id) else sum(each))
        assert same(got[m.id].expected_red, want[0]) and same(got[m.id].expected_blue, want[1])
        assert same(got[m.id].expected_margin, None if None in want else want[0] - want[1])


def test_rating_stability(spark, season):
    root, read, rows = season
    starts = {e.id: e.start for e in read["events"].itertuples() if not pd.isna(e.start)}
    days = {}
    for m in rows:
        if is_played(m) and m.round == 2 and not pd.isna(m.event_id) and not pd.isna(m.scheduled):
            days[m] = (m.scheduled - starts.get(int(m.event_id), pd.Timestamp(0))) // pd.Timedelta(days=1)
    last = defaultdict(lambda: -10**9)
    for m, d in days.items():
        last[m.event_id] = max(last[m.event_id], d)
    full, earlier = opr_by_pinv(days), opr_by_pinv([m for m, d in days.items() if d < last[m.event_id]])
    got = jobs.rating_stability(spark, root).toPandas()
    assert {(g.event_id, g.team_id) for g in got.itertuples()} == {k for k in full if k[1] is not None}
    for g in got.itertuples():
        k = (g.event_id, g.team_id)
        assert same(g.opr, full[k]) and same(g.earlier_opr, earlier.get(k))
        assert same(g.change, full[k] - earlier[k] if k in earlier else None)


def test_schedule_strength(spark, season):
    root, _, rows = season
    opr, met = opr_by_pinv(rows), defaultdict(lambda: [0, [], []])
    for m in rows:
        if m.round != 2 or pd.isna(m.event_id):
            continue
        red, blue = ({number(getattr(m, f"{c}_{k}_id")) for k in (0, 1)} - {None} for c in ("red", "blue"))
        for t in red | blue:
            entry = met[int(m.event_id), t]
            entry[0] += 1
            for k, (a, b) in enumerate([(red, blue), (blue, red)], 1):
                others = ((a if t in red else set()) | (b if t in blue else set())) - {t}
                entry[k] += [opr[int(m.event_id), o] for o in others if (int(m.event_id), o) in opr]
    got = jobs.schedule_strength(spark, root).toPandas()
    assert len(got) == len(met)
    for g in got.itertuples():
        n, partners, opponents = met[g.event_id, g.team_id]
        assert g.matches == n
        assert same(g.partner_opr, np.mean(partners) if partners else None)
        assert same(g.opponent_opr, np.mean(opponents) if opponents else None)


def test_team_overview(spark, season):
    root, read, rows = season
    opr = opr_by_pinv(rows)
    best, events, results = {}, defaultdict(set), defaultdict(list)
    for (event, team), x in opr.items():
        if event is not None:
            best[team] = max(x, best.get(team, x))
    for m in rows:
        for c, o in (("red", "blue"), ("blue", "red")):
            for t in {number(getattr(m, f"{c}_{k}_id")) for k in (0, 1)}:
                events[t].add(number(m.event_id))
                if is_played(m):
                    results[t].append((getattr(m, f"{c}_score"), getattr(m, f"{o}_score")))
    rank = read["rankings"].groupby("team_id")["rank"].min()
    got = jobs.team_overview(spark, root).toPandas()
    assert sorted(got.id) == sorted(read["teams"].id)
    for g in got.itertuples():
        r = results[g.id]
        assert g.events == len(events[g.id] - {None})
        assert (g.played, g.wins, g.losses, g.ties) == (
            len(r), sum(a > b for a, b in r), sum(a < b for a, b in r), sum(a == b for a, b in r))
        assert same(g.mean_score, np.mean([a for a, _ in r]) if r else None)
        assert same(g.best_rank, rank.get(g.id)) and same(g.best_opr, best.get(g.id))


def test_team_rating_trend(spark, season):
    root, read, rows = season
    starts = {e.id: e.start.timestamp() / 86400 for e in read["events"].itertuples() if not pd.isna(e.start)}
    points = defaultdict(list)
    for (event, team), x in opr_by_pinv(rows).items():
        if team is not None:
            points[team] += [(starts[event], x)] if event in starts else []
    got = jobs.team_rating_trend(spark, root).toPandas()
    assert set(got.team_id) == set(points)
    for g in got.itertuples():
        p = np.array(points[g.team_id]).reshape(-1, 2)
        x = p[:, 0] - (p[:, 0].mean() if len(p) else 0)
        assert g.events == len(p)
        assert same(g.opr_per_day, (x @ p[:, 1]) / (x @ x) if len(set(p[:, 0])) > 1 else None)


def test_stored_drift_counts_changed_columns(spark):
    from scoutbook.operators.history import column_drift
    stored = matches_df(spark, [match_row(1, [1, 2], [3, 4], 5, 6), match_row(2, [1, 3], [2, 4], 7, None, name="Q2"),
                                match_row(3, [1], [2], 1, 1)])
    later = dt.datetime(2026, 4, 1, tzinfo=UTC)
    landed = matches_df(spark, [match_row(1, [1, 2], [3, 4], 5, 9), match_row(2, [1, 3], [2, 4], 7, 8, name="q2"),
                                match_row(4, [1], [2], 1, 1)])
    landed = landed.selectExpr("*", "1L page_id", "0 position", f"timestamp'{later:%Y-%m-%d}' landed_at")
    cols = schemas.columns(schemas.STORED_MATCHES)
    got = {r.column_name: (r.compared, r.changed) for r in column_drift(stored, landed, cols, True).collect()}
    assert set(got) == set(cols) - {"id"}
    assert {c: n for c, n in got.items() if n != (2, 0)} == {"blue_score": (2, 2), "name": (2, 1)}


def test_stored_drift_covers_every_table(spark):
    got = jobs.stored_drift(spark, data_dir("odd")).toPandas()
    assert len(got) == sum(len(s.fields) - 1 for s in schemas.STORED.values())
    assert (got.groupby("table_name").compared.nunique() == 1).all()


def test_event_summary_refresh(spark):
    root = data_dir("sf0.001")
    got = jobs.event_summary_refresh(spark, root).toPandas()
    before = jobs.team_ratings(spark, root).toPandas().dropna().set_index(["event_id", "team_id"]).opr.to_dict()
    now = opr_by_pinv(list(jobs.merge_matches(spark, root).toPandas().itertuples()))
    assert len(got) and not got.duplicated(["event_id", "team_id", "ranking_id"]).any()
    for g in got.itertuples():
        assert same(g.opr, now[g.event_id, g.team_id]) and same(g.previous_opr, before.get((g.event_id, g.team_id)))


def test_alliance_selection_equals_plain_picking(spark):
    root = data_dir("odd")
    matches = tables.read_table(spark, root, "stored_matches").where("round = 2 and scored")
    opr = {(r["event_id"], r["team_id"]): r["opr"] for r in solve_ratings(matches).collect()}
    free = {}
    for r in tables.read_table(spark, root, "stored_rankings").collect():
        key = (r["event_id"], r["team_id"])
        if None not in key and r["rank"] is not None and key in opr:
            group = free.setdefault((r["event_id"], r["division_id"]), {})
            group[r["team_id"]] = min(r["rank"], group.get(r["team_id"], r["rank"]))
    want = {}
    for (event, division), ranks in free.items():
        seed = 0
        while len(ranks) > 1:
            captain = min(ranks, key=lambda t: (ranks[t], t))
            del ranks[captain]
            partner = min(ranks, key=lambda t: (-round(opr[event, t], 6), t))
            del ranks[partner]
            seed += 1
            want[event, division, seed] = (captain, partner, opr[event, captain] + opr[event, partner])
    got = {(r["event_id"], r["division_id"], r["seed"]): (r["captain_id"], r["partner_id"], r["alliance_opr"])
           for r in jobs.alliance_selection(spark, root).collect()}
    assert got.keys() == want.keys() and len(want) > 50
    for key, (captain, partner, total) in want.items():
        assert got[key][:2] == (captain, partner) and abs(got[key][2] - total) < 1e-6


def test_schedule_conflicts_are_reported_once(spark):
    """Made-up bookings: team 1 twice within a match's length, a shared field, and a match that starts as another ends."""
    def at(minute, second=0):
        return dt.datetime(2026, 4, 2, 9, minute, second)
    rows = [match_row(1, [1, 1], [2, 3], 0, 0, scheduled=at(0), field="A"), match_row(2, [4, 1], [5, 6], 0, 0, event=2, scheduled=at(3, 30), field="A"),
            match_row(3, [7, 8], [9, None], 0, 0, scheduled=at(4), field="A"), match_row(4, [10, 11], [12, None], 0, 0, scheduled=at(5), field="A"),
            match_row(5, [1, 2], [3, 4], 0, 0, field="A")]
    got = {tuple(r) for r in schedule_conflicts(matches_df(spark, rows), 4).collect()}
    assert got == {("team", 1, None, None, 1, 2, 30.0), ("field", None, 1, "A", 3, 4, 180.0)}
