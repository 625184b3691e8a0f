"""Standard errors and suspect scores against dense pseudo-inverses, and refits without each alliance."""

import collections

import numpy as np
import pandas as pd
import pytest

from scoutbook import jobs
from scoutbook.sources import tables
from tests.builders import match_row
from tests.compare import data_dir


def systems(rows, scored_only):
    """Per event: the alliances (match, colour), their 0/1 member matrix, scores and members."""
    events = {}
    for m in rows:
        if m["red_score"] is None or m["blue_score"] is None or scored_only and not m["scored"]:
            continue
        for color in ("red", "blue"):
            events.setdefault(m["event_id"], []).append(
                (m["id"], color, {m[f"{color}_0_id"], m[f"{color}_1_id"]}, m[f"{color}_score"]))
    for event, alliances in events.items():
        teams = sorted({t for a in alliances for t in a[2]}, key=lambda t: (t is None, t or 0))
        yield event, alliances, teams, np.array([[float(t in a[2]) for t in teams] for a in alliances]), np.array([float(a[3]) for a in alliances])


def determined(m, sums, tolerance=1e-8):
    """Whether all least-squares solutions give each row of sums the same value."""
    return np.abs(sums - sums @ np.linalg.pinv(m) @ m).max(axis=1) < tolerance


def plain_errors(rows):
    out = {}
    for event, _, teams, m, b in systems(rows, scored_only=False):
        x = np.linalg.pinv(m) @ b
        free = len(b) - np.linalg.matrix_rank(m)
        known = determined(m, np.eye(len(teams)))
        spread = np.diag(np.linalg.pinv(m.T @ m)) * ((b - m @ x) ** 2).sum() / max(free, 1)
        for k, team in enumerate(teams):
            out[event, team] = (x[k], np.sqrt(spread[k]) if free and known[k] else None)
    return out


def plain_suspects(rows):
    out = {}
    for event, alliances, _, m, b in systems(rows, scored_only=True):
        for k, (match, color, _, score) in enumerate(alliances):
            rest, scores = np.delete(m, k, 0), np.delete(b, k)
            if not len(rest) or not determined(rest, m[k:k + 1])[0]:
                out[match, color] = (event, score, None, None, None)
                continue
            x = np.linalg.pinv(rest) @ scores
            expected, free = m[k] @ x, len(scores) - np.linalg.matrix_rank(rest)
            variance = ((scores - rest @ x) ** 2).sum() / free if free else 0
            spread = 1 + m[k] @ np.linalg.pinv(rest.T @ rest) @ m[k]
            out[match, color] = (event, score, expected, score - expected,
                                 (score - expected) / np.sqrt(variance * spread) if variance >= 1e-9 else None)
    return out


def check(got, want):
    assert got.keys() == want.keys() and len(want)
    for key, values in want.items():
        for a, b in zip(got[key], values):
            assert (a is None) == (b is None) and (a is None or a == b or a == pytest.approx(b, rel=1e-6, abs=1e-6)), (key, got[key], values)


@pytest.fixture(scope="module")
def odd_matches():
    """Made-up events: inseparable partners, empty slots, lone alliances, exact fits, no event."""
    rng = np.random.default_rng(4)
    rows = []

    def play(event, pairs, **extra):
        for red, blue in pairs:
            rows.append(match_row(len(rows), red, blue, *map(int, rng.integers(5, 90, 2)), event=event, **extra))

    teams = [2**53 + k for k in range(9)]
    play(1, [(rng.choice(teams, 2, False).tolist(), rng.choice(teams, 2, False).tolist()) for _ in range(14)])
    play(2, [([1, 2], [3, 4]), ([1, 2], [3, 5]), ([4, 5], [1, 2])])          # 1 and 2 only play together
    play(3, [([1, None], [2, 3]), ([2, None], [1, 3]), ([None, None], [1, 2]), ([3, None], [1, 2])])
    play(4, [([1, None], [2, None]), ([3, None], [4, None])])                # the phantom is in every alliance
    play(5, [([1], [2])])
    play(None, [([1, 2], [3, 4]), ([1, 3], [2, 4]), ([1, 4], [2, 3]), ([1, 1], [2, 2])])
    for k in range(6):  # two divisions linked by the phantom only
        play(6, [([10 + k % 4, 10 + (k + 1) % 4], [10 + (k + 2) % 4, None if k % 3 == 0 else 10 + (k + 3) % 4]),
                 ([20 + k % 3, 20 + (k + 1) % 3], [20 + (k + 2) % 3, None if k % 2 else 23])], division=k % 2)
    for red, blue in [([1, 2], [3, 4]), ([1, 3], [2, 4]), ([1, 4], [2, 3])] * 2:
        rows.append(match_row(len(rows), red, blue, sum(red) * 10, sum(blue) * 10, event=7))
    rows.append(match_row(len(rows), [1, 2], [3, 4], None, 3, event=8))
    rows.append(match_row(len(rows), [1, 2], [3, 4], 0, 0, event=9, scored=False))
    return rows


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_given_matches_equal_dense_solutions(spark, folder):
    rows = [r.asDict() for r in tables.read_table(spark, data_dir(folder), "stored_matches").collect()]
    check({(r["event_id"], r["team_id"]): (r["opr"], r["std_error"]) for r in jobs.rating_uncertainty(spark, data_dir(folder)).collect()},
          plain_errors(rows))
    # A refit without each alliance is slow: every score of the smaller events is checked that way.
    sizes = collections.Counter(r["event_id"] for r in rows)
    small = {e for e, n in sizes.items() if n <= 40}
    check({(r["match_id"], r["color"]): (r["event_id"], r["score"], r["expected"], r["deviation"], r["t"])
           for r in jobs.suspect_scores(spark, data_dir(folder)).collect() if r["event_id"] in small},
          plain_suspects([r for r in rows if r["event_id"] in small]))
