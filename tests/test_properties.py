"""Randomised laws: merges follow the ordering rule, ratings equal pinv on random tournaments."""

import datetime as dt

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scoutbook import schemas
from scoutbook.operators import versions
from scoutbook.operators.ratings import solve_ratings
from tests.builders import match_row, matches_df
from tests.test_ratings import brute_force, check_against

COLS = schemas.columns(schemas.STORED_MATCHES)
BASE = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)

landed_version = st.tuples(
    st.integers(1, 4),                        # match id
    st.one_of(st.none(), st.integers(0, 3)),  # updated_at, in hours (null: oldest)
    st.integers(0, 3),                        # landed_at, in hours
    st.integers(1, 5),                        # page id
    st.integers(0, 3),                        # position
    st.integers(0, 99),                       # red score, to tell versions apart
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(landed_version, min_size=1, max_size=12, unique_by=lambda v: (v[3], v[4])),
       st.lists(st.tuples(st.integers(1, 6), st.one_of(st.none(), st.integers(0, 3))), max_size=4,
                unique_by=lambda v: v[0]))
def test_merge_picks_the_greatest_version(spark, landed, stored):
    def hours(h):
        return None if h is None else BASE + dt.timedelta(hours=h)
    s_rows = [match_row(i, [1, 2], [3, 4], 1000 + i, 0, updated_at=hours(u)) for i, u in stored]
    l_rows = []
    for mid, upd, land, pid, pos, score in landed:
        r = match_row(mid, [1, 2], [3, 4], score, 0, updated_at=hours(upd))
        r.update(landed_at=hours(land), page_id=pid, position=pos)
        l_rows.append(r)
    schema = schemas.T.StructType(schemas.STORED_MATCHES.fields + [
        schemas.T.StructField("landed_at", schemas.TS), schemas.T.StructField("page_id", schemas.L),
        schemas.T.StructField("position", schemas.T.IntegerType())])
    got = versions.merge_by_id(matches_df(spark, s_rows), spark.createDataFrame(l_rows, schema), COLS, True)
    got = {r.id: r.red_score for r in got.collect()}

    def key(row, landed_flag):
        u = row["updated_at"]
        return (u is not None, u or BASE, landed_flag, row.get("landed_at") or BASE,
                row.get("page_id") or 0, row.get("position") or 0)
    want = {}
    for row, flag in [(r, 0) for r in s_rows] + [(r, 1) for r in l_rows]:
        k = key(row, flag)
        if row["id"] not in want or k > want[row["id"]][0]:
            want[row["id"]] = (k, row["red_score"])
    assert got == {i: v for i, (_, v) in want.items()}


slot = st.one_of(st.none(), st.integers(1, 7))
match = st.tuples(slot, slot, slot, slot, st.integers(0, 60), st.integers(0, 60), st.integers(1, 2))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(match, min_size=1, max_size=10))
def test_ratings_equal_pinv_on_random_tournaments(spark, ms):
    rows = [match_row(i, [a, b], [c, d], rs, bs, event=ev) for i, (a, b, c, d, rs, bs, ev) in enumerate(ms)]
    df = matches_df(spark, rows)
    got = solve_ratings(df).toPandas()
    check_against(got, brute_force(pd.DataFrame(rows)), tol=1e-6)
    assert np.isfinite(got[["opr", "ccwm", "dpr"]].to_numpy()).all()
