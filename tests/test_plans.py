"""Physical plans: filters reach the scan, columns are pruned, Python runs only in the solver."""

import contextlib
import io

import pytest

from scoutbook import jobs
from tests.compare import data_dir

RATING_JOBS = {"team_ratings", "opr", "ccwm", "dpr", "pooled_ratings", "rating_leaderboard", "ratings_with_ranks",
               "comparison_series", "rating_residuals", "rank_rating_correlation", "team_rating_history",
               "top_teams_by_region", "season_leaderboard", "event_overview", "elimination_prediction"}
PLAIN_JOBS = ["page_records", "flatten_matches", "conform_columns", "events_in_region_since", "teams_for_events",
              "matches_for_events", "match_schedule", "participants", "head_to_head", "high_score_leaders",
              "approx_score_quantiles", "approx_distinct_teams", "referential_orphans", "region_season_summary",
              "snapshot_as_of", "match_change_feed", "score_corrections", "sync_plan", "skip_matches",
              "duplicate_record_audit", "landing_lag", "weekly_score_trend", "event_labels"]


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_event_filter_reaches_the_scan(spark):
    p = plan(jobs.event_matches(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(event_id), EqualTo(event_id,40000)]" in p


def test_slot_projection_prunes_columns(spark):
    p = plan(jobs.participants(spark, data_dir("sf0.001")))
    read = [line for line in p.splitlines() if line.strip().startswith("ReadSchema")]
    assert read and all("name" not in line and "scheduled" not in line for line in read)


@pytest.mark.parametrize("name", PLAIN_JOBS)
def test_no_python_outside_the_solver(spark, name):
    p = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in p


def test_ratings_use_one_grouped_python_pass(spark):
    p = plan(jobs.team_ratings(spark, data_dir("sf0.001")))
    assert p.count("MapInPandas (") == 1 and "FlatMapGroupsInPandas" not in p
    assert "BatchEvalPython" not in p and "CartesianProduct" not in p
