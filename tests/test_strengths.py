"""Win strengths, forecasts of standings and their backtest, against conditions and plain Python."""

import datetime as dt
import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from scoutbook import jobs
from scoutbook.sources import tables
from tests.compare import data_dir


def sides(m):
    return [{int(t) for t in (getattr(m, f"{c}_0_id"), getattr(m, f"{c}_1_id")) if not pd.isna(t)} for c in ("red", "blue")]


def is_played(m):
    return m.scored is True and not pd.isna(m.red_score) and not pd.isna(m.blue_score)


def red_chance(m, strength):
    red, blue = (sum(strength.get(t, 0) for t in side) for side in sides(m))
    return 1 / (1 + math.exp(blue - red))


def red_result(m):
    return 0.5 + 0.5 * np.sign(m.red_score - m.blue_score)


def misses(rows, strength):
    """How far each team is from the condition that defines its strength."""
    left = {t: -s for t, s in strength.items()}
    for m in rows:
        miss = red_result(m) - red_chance(m, strength)
        for sign, side in zip((1, -1), sides(m)):
            for t in side:
                left[t] += sign * miss
    return max(map(abs, left.values()))


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def season(request, spark):
    root = data_dir(request.param)
    return root, list(tables.read_table(spark, root, "stored_matches").toPandas().itertuples())


def test_strengths_meet_their_condition(spark, season):
    root, rows = season
    rows = [m for m in rows if is_played(m)]
    got = jobs.win_ratings(spark, root).toPandas()
    count = defaultdict(int)
    for m in rows:
        for t in set().union(*sides(m)):
            count[t] += 1
    assert dict(zip(got.team_id, got.matches)) == count
    assert misses(rows, dict(zip(got.team_id, got.strength))) < 1e-5


def test_standings_forecast_of_a_season(spark, season):
    root, rows = season
    got = jobs.standings_forecast(spark, root).toPandas()
    schedule = [m for m in rows if m.round == 2 and (m.scored is not True or is_played(m))]
    key = lambda m: tuple(None if pd.isna(x) else int(x) for x in (m.event_id, m.division_id))
    still_on = {key(m) for m in schedule if m.scored is not True}
    teams = {(*key(m), t) for m in schedule if key(m) in still_on for t in set().union(*sides(m))}
    assert {(*key(r), r.team_id) for r in got.itertuples()} == teams and len(got) == len(teams)
    for _, division in got.groupby(["event_id", "division_id"], dropna=False):
        n = len(division)
        assert division.first_chance.sum() == pytest.approx(1) and division.mean_place.sum() == pytest.approx(n * (n + 1) / 2)
