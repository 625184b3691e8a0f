import numpy as np
import pandas as pd
import pytest

from scoutbook import jobs
from scoutbook.operators import ratings
from scoutbook.operators.ratings import normal_terms, rated_alliances, solve_ratings
from scoutbook.sources import tables
from tests.builders import match_row, matches_df
from tests.compare import data_dir

HAND = {1: ([1, 2], [3, 4], 30, 70), 2: ([1, 3], [2, 4], 40, 60), 3: ([1, 4], [2, 3], 50, 50),
        4: ([1, 2], [3, 4], 0, 0)}

CASES = [
    ("full rank", [1, 2, 3], [10, 20, 30, 40], [-30, -10, 10, 30], [40, 30, 20, 10]),
    ("inseparable partners", [1], [15, 15, 35, 35], [-20, -20, 20, 20], [35, 35, 15, 15]),
    ("rank deficient", [1, 2], [10, 20, 30, 40], [-30, -10, 10, 30], [40, 30, 20, 10]),
    ("inconsistent", [1, 2, 3, 4], [8.75, 18.75, 18.75, 28.75], [-20, 0, 0, 20], [28.75, 18.75, 18.75, 8.75]),
]


def brute_force(pdf: pd.DataFrame) -> dict:
    """pinv(M)·b per event straight from the definition."""
    out = {}
    pdf = pdf[pdf.red_score.notna() & pdf.blue_score.notna()]
    for ev, g in pdf.groupby("event_id", dropna=False):
        rows = []
        for _, r in g.iterrows():
            for c, o in (("red", "blue"), ("blue", "red")):
                mem = {None if pd.isna(r[f"{c}_{s}_id"]) else int(r[f"{c}_{s}_id"]) for s in (0, 1)}
                rows.append((mem, float(r[f"{c}_score"]), float(r[f"{c}_score"] - r[f"{o}_score"])))
        teams = sorted({t for m, _, _ in rows for t in m}, key=lambda t: (t is None, t or 0))
        ix = {t: i for i, t in enumerate(teams)}
        M = np.zeros((len(rows), len(teams)))
        for k, (m, _, _) in enumerate(rows):
            for t in m:
                M[k, ix[t]] = 1.0
        X = np.linalg.pinv(M) @ np.array([[a, b] for _, a, b in rows])
        for t, i in ix.items():
            out[(None if pd.isna(ev) else int(ev), t)] = (X[i, 0], X[i, 1])
    return out


def check_against(got: pd.DataFrame, expected: dict, tol=1e-6):
    assert len(got) == len(expected)
    for r in got.itertuples():
        key = (None if pd.isna(r.event_id) else int(r.event_id), None if pd.isna(r.team_id) else int(r.team_id))
        e_opr, e_ccwm = expected[key]
        assert abs(r.opr - e_opr) <= tol * max(1.0, abs(e_opr))
        assert abs(r.ccwm - e_ccwm) <= tol * max(1.0, abs(e_ccwm))
        assert abs(r.dpr - (e_opr - e_ccwm)) <= tol * max(1.0, abs(e_opr - e_ccwm))


@pytest.mark.parametrize("name,sel,opr,ccwm,dpr", CASES)
def test_hand_cases(spark, name, sel, opr, ccwm, dpr):
    rows = [match_row(m, *HAND[m]) for m in sel]
    got = solve_ratings(matches_df(spark, rows)).toPandas().sort_values("team_id")
    assert list(got.team_id) == [1, 2, 3, 4]
    assert np.allclose(got.opr, opr) and np.allclose(got.ccwm, ccwm) and np.allclose(got.dpr, dpr)


def test_colour_swap_and_row_order_change_nothing(spark):
    rows = [match_row(m, *HAND[m]) for m in (1, 2, 3, 4)]
    swapped = [match_row(m, HAND[m][1], HAND[m][0], HAND[m][3], HAND[m][2]) for m in (4, 3, 2, 1)]
    a = solve_ratings(matches_df(spark, rows)).toPandas().sort_values("team_id").reset_index(drop=True)
    b = solve_ratings(matches_df(spark, swapped)).toPandas().sort_values("team_id").reset_index(drop=True)
    assert np.allclose(a[["opr", "ccwm", "dpr"]], b[["opr", "ccwm", "dpr"]])


def test_phantom_slot_one_team_twice_and_null_score(spark):
    rows = [
        match_row(1, [1, None], [3, 4], 30, 70),   # empty slot: a phantom member
        match_row(2, [1, 1], [2, 4], 40, 60),      # team 1 twice: counted once
        match_row(3, [1, 4], [2, 3], 50, None),    # null score: not rated
        match_row(4, [2, 3], [None, None], 20, 25),
        match_row(5, [1, 2], [3, 4], 35, 45, event=2),
    ]
    df = matches_df(spark, rows)
    got = solve_ratings(df).toPandas()
    check_against(got, brute_force(df.toPandas()))
    assert got.team_id.isna().sum() == 1  # one phantom, only in event 1


def test_event_without_rated_match_gives_no_rows(spark):
    df = matches_df(spark, [match_row(1, [1, 2], [3, 4], None, None, event=7)])
    assert solve_ratings(df).count() == 0


@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_matches_brute_force_on_tables(spark, sf):
    m = tables.read_table(spark, data_dir(sf), "stored_matches")
    check_against(solve_ratings(m).toPandas(), brute_force(m.toPandas()))


def test_split_and_distributed_paths_agree(spark):
    m = tables.read_table(spark, data_dir("sf0.001"), "stored_matches")
    base = solve_ratings(m).toPandas()
    # A tiny task limit forces component splitting and distributed conjugate gradient.
    forced = solve_ratings(m, task_limit=20).toPandas()
    key = ["event_id", "team_id"]
    j = base.merge(forced, on=key, suffixes=("", "_f"))
    assert len(j) == len(base) == len(forced)
    assert np.allclose(j.opr, j.opr_f, atol=1e-6) and np.allclose(j.ccwm, j.ccwm_f, atol=1e-6)


def test_groups_across_tasks_get_the_shortest_solution(spark):
    # Made-up matches: teams 1 and 2 only play together, 5 to 8 only across two sides, and one slot is empty.
    rows = [match_row(1, [1, 2], [5, 6], 30, 70), match_row(2, [5, 8], [7, 6], 40, 60), match_row(3, [5, 6], [1, 2], 35, 20),
            match_row(4, [10, 11], [11, 12], 9, 4), match_row(5, [10, 12], [10, None], 3, 8), match_row(6, [11, 12], [12, 10], 7, 2)]
    df = matches_df(spark, rows)
    check_against(solve_ratings(df, task_limit=0).toPandas(), brute_force(df.toPandas()))


def test_pooled_equals_per_event_on_one_event(spark):
    rows = [match_row(m, *HAND[m]) for m in (1, 2, 3)]
    df = matches_df(spark, rows)
    a = solve_ratings(df).toPandas().sort_values("team_id")
    b = solve_ratings(df, group_cols=[]).toPandas().sort_values("team_id")
    assert np.allclose(a.opr, b.opr) and np.allclose(a.ccwm, b.ccwm)


def test_pooled_brute_force(spark):
    m = tables.read_table(spark, data_dir("sf0.001"), "stored_matches")
    pdf = m.toPandas()
    pdf["event_id"] = 0
    expected = {(None, t): v for (_, t), v in brute_force(pdf).items()}
    got = solve_ratings(m, group_cols=[]).toPandas()
    got["event_id"] = None
    check_against(got, expected, tol=1e-4)


def test_normal_equations_hold(spark):
    """Mᵀ(Mx - b) = 0 for the returned OPR on real data."""
    m = tables.read_table(spark, data_dir("odd"), "stored_matches")
    r = solve_ratings(m).toPandas()
    pdf = m.toPandas()
    pdf = pdf[pdf.red_score.notna() & pdf.blue_score.notna()]
    def k(x):
        return None if pd.isna(x) else int(x)
    opr = {(k(e), k(t)): v for e, t, v in zip(r.event_id, r.team_id, r.opr)}
    grad = {}
    for _, row in pdf.iterrows():
        for c in ("red", "blue"):
            mem = {None if pd.isna(row[f"{c}_{s}_id"]) else int(row[f"{c}_{s}_id"]) for s in (0, 1)}
            res = sum(opr[(k(row.event_id), t)] for t in mem) - row[f"{c}_score"]
            for t in mem:
                grad[(k(row.event_id), t)] = grad.get((k(row.event_id), t), 0.0) + res
    assert max(abs(v) for v in grad.values()) < 1e-6


def test_leaderboard_drops_unstored_after_solving(spark, data_root):
    lb = jobs.rating_leaderboard(spark, data_dir("sf0.001")).toPandas()
    assert lb.team_id.notna().all()
    for _, g in lb.groupby("event_id"):
        g = g.sort_values("place")
        assert list(g.place) == list(range(1, len(g) + 1))
        assert (g.opr.diff().dropna() <= 1e-12).all()


def test_groups_cut_by_arrow_batches_are_carried_whole(spark):
    m = tables.read_table(spark, data_dir("odd"), "stored_matches")
    base = solve_ratings(m).toPandas()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        small = solve_ratings(m).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    key = ["event_id", "team_id"]
    j = base.merge(small, on=key, how="outer", suffixes=("", "_s"), indicator=True)
    assert (j._merge == "both").all() and len(j) == len(base)
    assert np.allclose(j.opr, j.opr_s, atol=1e-9) and np.allclose(j.ccwm, j.ccwm_s, atol=1e-9)


def test_team_ids_beyond_double_precision_stay_exact(spark):
    big = 2 ** 60
    rows = [match_row(m, [big + t for t in HAND[m][0]], [big + t for t in HAND[m][1]], HAND[m][2], HAND[m][3])
            for m in (1, 2, 3)]
    got = {r.team_id: r.opr for r in solve_ratings(matches_df(spark, rows)).collect()}
    assert set(got) == {big + 1, big + 2, big + 3, big + 4}
    assert np.allclose([got[big + t] for t in (1, 2, 3, 4)], [10, 20, 30, 40])


def test_alliances_are_summed_only_where_their_pair_is_gathered(spark, capsys):
    # Sums formed while matches are read would fill memory with nearly one entry for each alliance.
    df = matches_df(spark, [match_row(1, [1, 2], [3, 4], 10, 20)])
    normal_terms(rated_alliances(df, ["event_id"]), ["event_id"]).explain()
    gathering, reading = capsys.readouterr().out.split("Exchange", 1)
    assert "HashAggregate" in gathering and "HashAggregate" not in reading and "Exchange" not in reading


def test_tasks_grow_in_number_and_not_in_rows(spark, monkeypatch):
    df = matches_df(spark, [match_row(k, [4 * k + 1, 4 * k + 2], [4 * k + 3, 4 * k + 4], 10, 20, event=k) for k in range(60)])
    monkeypatch.setattr(ratings, "TASK_ROWS", 4)
    got = solve_ratings(df)
    assert got.rdd.getNumPartitions() == 30
    check_against(got.toPandas(), brute_force(df.toPandas()))
