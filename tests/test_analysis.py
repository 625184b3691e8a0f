"""Rating-based reports against plain pandas computations over the same ratings."""

import collections

import numpy as np
import pandas as pd
import pytest

from scoutbook import jobs
from scoutbook.operators import reports
from scoutbook.operators.ratings import solve_ratings
from scoutbook.sources import tables
from tests.compare import data_dir


def _k(x):
    return None if pd.isna(x) else int(x)


@pytest.fixture(scope="module")
def odd(spark):
    root = data_dir("odd")
    m = tables.read_table(spark, root, "stored_matches")
    return root, m.toPandas(), solve_ratings(m).toPandas()


def test_rating_residuals(spark, odd):
    root, m, r = odd
    got = jobs.rating_residuals(spark, root).toPandas().set_index("event_id")
    opr = {(_k(e), _k(t)): v for e, t, v in zip(r.event_id, r.team_id, r.opr)}
    m = m[m.red_score.notna() & m.blue_score.notna() & m.event_id.notna()]
    errs = {}
    for row in m.itertuples():
        for c in ("red", "blue"):
            mem = {_k(getattr(row, f"{c}_0_id")), _k(getattr(row, f"{c}_1_id"))}
            pred = sum(opr[(int(row.event_id), t)] for t in mem)
            errs.setdefault(int(row.event_id), []).append(pred - getattr(row, f"{c}_score"))
    for ev, e in errs.items():
        e = np.array(e)
        assert got.loc[ev, "alliances"] == len(e)
        assert abs(got.loc[ev, "rmse"] - np.sqrt((e ** 2).mean())) < 1e-6
        assert abs(got.loc[ev, "max_abs_error"] - np.abs(e).max()) < 1e-6
        assert got.loc[ev, "members"] == (r.event_id == ev).sum()


def test_rank_rating_correlation(spark):
    root = data_dir("sf0.001")
    rwr = jobs.ratings_with_ranks(spark, root).toPandas()
    got = jobs.rank_rating_correlation(spark, root).toPandas().set_index("event_id")
    d = rwr[rwr["rank"].notna() & rwr.opr.notna()]
    for ev, g in d.groupby("event_id"):
        ra, rb = g["rank"].rank(method="average"), g.opr.rank(method="average")
        want = None if len(g) < 3 or ra.nunique() < 2 or rb.nunique() < 2 else np.corrcoef(ra, rb)[0, 1]
        have = got.loc[ev, "spearman"]
        assert got.loc[ev, "n"] == len(g)
        assert (want is None and pd.isna(have)) or abs(have - want) < 1e-9


def test_elimination_prediction(spark):
    root = data_dir("sf0.001")
    m = tables.read_table(spark, root, "stored_matches")
    qual = solve_ratings(m.where("round = 2")).toPandas()
    opr = {(int(e), int(t)): v for e, t, v in zip(qual.event_id, qual.team_id, qual.opr) if not pd.isna(t)}
    got = jobs.elimination_prediction(spark, root).toPandas().set_index("event_id")
    pdf = m.toPandas()
    test = pdf[pdf.scored.eq(True) & pdf.red_score.notna() & pdf.blue_score.notna() & (pdf["round"] >= 3)]
    for ev, g in test.groupby("event_id"):
        pred = corr = 0
        for row in g.itertuples():
            slots = [getattr(row, s) for s in ("red_0_id", "red_1_id", "blue_0_id", "blue_1_id")]
            if any(pd.isna(s) or (int(ev), int(s)) not in opr for s in slots):
                continue
            red = opr[(int(ev), int(slots[0]))] + opr[(int(ev), int(slots[1]))]
            blue = opr[(int(ev), int(slots[2]))] + opr[(int(ev), int(slots[3]))]
            if red == blue:
                continue
            pred += 1
            corr += (red > blue and row.red_score > row.blue_score) or (blue > red and row.blue_score > row.red_score)
        assert (got.loc[ev, "eliminations"], got.loc[ev, "predicted"], got.loc[ev, "correct"]) == (len(g), pred, corr)


def test_top_teams_by_region_and_history(spark):
    root = data_dir("sf0.01")
    r = solve_ratings(tables.read_table(spark, root, "stored_matches")).toPandas()
    teams = tables.read_table(spark, root, "stored_teams").toPandas()
    per = r[r.team_id.notna()].groupby("team_id").opr.agg(["mean", "count"]).reset_index()
    j = per.merge(teams, left_on="team_id", right_on="id")
    got = jobs.top_teams_by_region(spark, root).toPandas()
    for region, g in j.groupby("region", dropna=False):
        want = g.sort_values(["mean", "team_id"], ascending=[False, True]).head(10)
        have = got[got.region.isna()] if pd.isna(region) else got[got.region == region]
        assert list(have.sort_values("place").team_id) == list(want.team_id)
    hist = jobs.team_rating_history(spark, root).toPandas()
    assert len(hist) == r.team_id.notna().sum()
    assert hist.prev_opr.isna().sum() == hist.team_id.nunique()


def test_season_leaderboard_places(spark):
    got = jobs.season_leaderboard(spark, data_dir("sf0.001")).toPandas().sort_values("place")
    assert list(got.place) == list(range(1, len(got) + 1))
    assert (np.diff(got.opr.to_numpy()) <= 1e-12).all()


def test_absent_tables_read_empty_with_columns(spark, scratch):
    df = jobs.table_scan(spark, scratch)
    assert df.count() == 0 and df.columns[:3] == ["id", "sku", "name"]
    counts = jobs.table_counts(spark, scratch).toPandas()
    assert counts.row_count.isna().all() and counts.is_empty.isna().all()
    desc = jobs.describe_tables(spark, scratch).toPandas()
    assert len(desc) == 4 and not desc["exists"].any()
    present = jobs.describe_tables(spark, data_dir("sf0.001")).toPandas()
    ev = present[present.table_name == "stored_events"].sort_values("position")
    assert list(ev.data_type) == ["bigint", "string", "string", "timestamp", "timestamp", "string", "boolean",
                                  "boolean", "bigint", "bigint"]


def test_division_ratings_brute_force(spark):
    from tests.test_ratings import brute_force
    root = data_dir("odd")
    m = tables.read_table(spark, root, "stored_matches").toPandas()
    m = m[m.event_id.notna() & m.division_id.notna()]
    m["event_id"] = m.event_id.astype("int64") * 1000 + m.division_id.astype("int64")
    want = brute_force(m)
    got = jobs.division_ratings(spark, root).toPandas()
    got = got[got.event_id.notna() & got.division_id.notna()]
    assert len(got) == len(want)
    for r in got.itertuples():
        e = want[(int(r.event_id) * 1000 + int(r.division_id), _k(r.team_id))]
        assert abs(r.opr - e[0]) < 1e-6 * max(1, abs(e[0])) and abs(r.ccwm - e[1]) < 1e-6 * max(1, abs(e[1]))


def test_upsets_are_mispredicted_wins(spark):
    root = data_dir("sf0.01")
    ups = jobs.upset_report(spark, root).toPandas()
    assert ((ups.winner == "red") == (ups.red_score > ups.blue_score)).all()
    assert ((ups.winner == "red") & (ups.red_opr < ups.blue_opr) | (ups.winner == "blue") & (ups.blue_opr < ups.red_opr)).all()
    pred = jobs.elimination_prediction(spark, root).toPandas().set_index("event_id")
    per = ups.groupby("event_id").size()
    for ev, n in per.items():
        assert n <= pred.loc[ev, "predicted"] - pred.loc[ev, "correct"]


def test_event_overview_top_team_is_first_place(spark):
    root = data_dir("sf0.001")
    lb = jobs.rating_leaderboard(spark, root).toPandas()
    first = lb[lb.place == 1].set_index("event_id")
    ov = jobs.event_overview(spark, root).toPandas().set_index("id")
    for ev, row in ov.iterrows():
        if ev in first.index:
            assert row.top_team_id == first.loc[ev, "team_id"] and abs(row.top_opr - first.loc[ev, "opr"]) < 1e-12
        else:
            assert pd.isna(row.top_team_id)
    for _, g in lb.groupby("event_id"):
        assert list(g.sort_values("place").team_id) == \
            list(g.sort_values(["opr", "team_id"], ascending=[False, True]).team_id)


def test_team_rating_history_brute_force(spark):
    root = data_dir("odd")
    r = solve_ratings(tables.read_table(spark, root, "stored_matches")).toPandas()
    ev = tables.read_table(spark, root, "stored_events").toPandas()[["id", "start"]]
    got = jobs.team_rating_history(spark, root).toPandas()
    r = r[r.team_id.notna()].merge(ev, left_on="event_id", right_on="id", how="left")
    want = {}
    for t, g in r.groupby("team_id"):
        # start ascending, then event id, nulls last in both
        g = g.assign(_ns=g.start.isna(), _ne=g.event_id.isna()).sort_values(["_ns", "start", "_ne", "event_id"])
        prev = None
        for row in g.itertuples():
            want[(int(t), _k(row.event_id))] = prev
            prev = row.opr
    assert len(got) == len(want)
    for row in got.itertuples():
        p = want[(int(row.team_id), _k(row.event_id))]
        assert (p is None and pd.isna(row.prev_opr)) or abs(row.prev_opr - p) < 1e-9


def test_comparison_series_rows(spark):
    """Made-up standings: three points for each ranked team, with nulls kept."""
    rows = [(1, 7, 70, "A - X", 2, 41.5, 30.0), (1, 8, None, None, None, None, 12.0)]
    ranked = spark.createDataFrame(rows, "event_id long, team_id long, ranking_id long, team_name string, rank long, "
                                         "average_points double, opr double")
    got = {tuple(r) for r in reports.comparison_series(ranked).collect()}
    assert got == {(1, "avg_points_vs_rank", 7, 70, "A - X", 41.5, 2.0, 41.5), (1, "avg_points_vs_opr", 7, 70, "A - X", 41.5, 30.0, 30.0),
                   (1, "rank_vs_opr", 7, 70, "A - X", 2.0, 30.0, 30.0), (1, "avg_points_vs_rank", 8, None, None, None, None, None),
                   (1, "avg_points_vs_opr", 8, None, None, None, 12.0, 12.0), (1, "rank_vs_opr", 8, None, None, None, 12.0, 12.0)}


def test_standings_from_matches_equal_plain_python(spark):
    root = data_dir("odd")
    records = collections.defaultdict(lambda: [0, 0, 0, 0])
    for m in tables.read_table(spark, root, "stored_matches").collect():
        if m["round"] != 2 or not m["scored"] or m["red_score"] is None or m["blue_score"] is None:
            continue
        for a, b in (("red", "blue"), ("blue", "red")):
            own, other = m[f"{a}_score"], m[f"{b}_score"]
            for team in {m[f"{a}_0_id"], m[f"{a}_1_id"]} - {None}:
                record = records[m["event_id"], m["division_id"], team]
                record[0 if own > other else 1 if own < other else 2] += 1
                record[3] += own
    places = collections.defaultdict(list)
    for (event, division, team), (wins, _, ties, points) in records.items():
        places[event, division].append((-2 * wins - ties, -points, team))
    rank = {(*g, t): k + 1 for g, order in places.items() for k, (_, _, t) in enumerate(sorted(order))}
    official = {(r["event_id"], r["division_id"], r["team_id"]): (r["wins"], r["losses"], r["ties"])
                for r in tables.read_table(spark, root, "stored_rankings").collect()}
    got = jobs.standings_from_matches(spark, root).collect()
    assert {(r["event_id"], r["division_id"], r["team_id"]) for r in got} == set(records)
    for r in got:
        key = (r["event_id"], r["division_id"], r["team_id"])
        assert [r["wins"], r["losses"], r["ties"], r["points"]] == records[key] and r["computed_rank"] == rank[key]
        if None not in key and None not in official.get(key, (None,)):
            assert r["record_agrees"] == (tuple(records[key][:3]) == official[key])
