"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds the landed page tables (``event_pages``, ``team_pages``,
``match_pages``, ``ranking_pages``) and the stored tables (``stored_events``,
``stored_teams``, ``stored_matches``, ``stored_rankings``) as Parquet.  Every
job returns a lazy DataFrame; jobs that write (merges, sync, streams,
exports, quarantines) write under a fresh folder of the session's shared
checkpoint directory and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutbook import schemas
from scoutbook.functions.columns import event_label
from scoutbook.operators import alliances, analysis, flatten, quality, reports, robust, season, strengths, timeline, uncertainty, versions
from scoutbook.operators.ratings import solve_ratings
from scoutbook.plans import checked_load, selection, sync
from scoutbook.sources import tables
from scoutbook.sources.store import UpsertLog, VersionedTable, new_run_folder
from scoutbook.streaming import refresh

# Default parameters of the sync and selection jobs.
REGION = "Eastbrook Coast"
SINCE = "2025-09-01T00:00:00+00:00"
AS_OF = "2026-06-15T12:00:00+00:00"
GRACE_DAYS = 2
DIVISION = 1
GRADES = ["High School"]
CHOSEN_EVENT = 40000
RANGE_LO = "2026-01-01T00:00:00+00:00"
RANGE_HI = "2026-03-31T23:59:59.999999+00:00"
MATCH_MINUTES = 4
SNAPSHOT_AT = "2026-05-01T00:00:00+00:00"

MATCH_COLS = schemas.columns(schemas.STORED_MATCHES)
EVENT_COLS = schemas.columns(schemas.STORED_EVENTS)
TEAM_COLS = schemas.columns(schemas.STORED_TEAMS)
RANKING_COLS = schemas.columns(schemas.STORED_RANKINGS)
LISTINGS = ["events", "teams", "matches", "rankings"]


def _stored(spark, root, name):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return tables.read_table(spark, root, f"stored_{name}")


def _pages(spark, root, listing):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return tables.read_pages(spark, root, listing)


def _all_pages(spark, root):
    return {k: _pages(spark, root, k) for k in LISTINGS}


def _ratings(spark, root):
    return solve_ratings(_stored(spark, root, "matches"))


def _leaderboard(spark, root):
    return reports.rating_leaderboard(_ratings(spark, root), _stored(spark, root, "teams"))


def _ratings_with_ranks(spark, root):
    return reports.ratings_with_ranks(_leaderboard(spark, root), _stored(spark, root, "rankings"))


def _current_events(spark, root):
    return selection.current_events(_pages(spark, root, "events"))


def _listed_events(spark, root):
    return selection.events_in_region_since(_current_events(spark, root), REGION, SINCE)


# ---- sources and flattening -------------------------------------------------------------

def page_records(spark: SparkSession, root: str) -> DataFrame:
    """Every landed record of the four listings, one row each, with page, landing time and position; no page cap."""
    return flatten.page_records(_all_pages(spark, root))


def flatten_events(spark, root):
    """Landed event records as stored event columns plus region, times parsed to UTC."""
    return flatten.flatten_events(_pages(spark, root, "events"))


def flatten_teams(spark, root):
    """Landed team records as stored team columns; region, postcode and city from the location."""
    return flatten.flatten_teams(_pages(spark, root, "teams"))


def flatten_matches(spark, root):
    """Landed match records with alliances pivoted to red/blue slot columns by colour and position."""
    return flatten.flatten_matches(_pages(spark, root, "matches"))


def flatten_rankings(spark, root):
    """Landed ranking records as stored ranking columns."""
    return flatten.flatten_rankings(_pages(spark, root, "rankings"))


def conform_columns(spark, root):
    """Stored and landed match rows in one fixed column set; missing columns as typed nulls."""
    target = schemas.T.StructType([schemas.T.StructField("source", schemas.S),
                                 *schemas.PROVENANCE.fields[:2], *schemas.STORED_MATCHES.fields])
    stored = _stored(spark, root, "matches").withColumn("source", F.lit("stored"))
    landed = flatten.flatten_matches(_pages(spark, root, "matches")).withColumn("source", F.lit("landed"))
    return flatten.conform(stored, target).unionByName(flatten.conform(landed, target))


def table_scan(spark, root):
    """The stored events table whole; empty with its declared columns when absent."""
    return _stored(spark, root, "events")


def describe_tables(spark, root):
    """Columns and types of each stored table, and whether it exists."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return tables.describe_tables(spark, root)


def table_counts(spark, root):
    """Row count of each stored table and whether it is empty (null when absent)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return tables.table_counts(spark, root)


def json_roundtrip(spark, root):
    """Exports stored matches as JSON lines to the shared folder and reads them back with the declared schema."""
    folder = new_run_folder(spark, "matches-json")
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    (_stored(spark, root, "matches").write.option("timestampFormat", fmt)
     .option("ignoreNullFields", "false").json(folder))
    return spark.read.schema(schemas.STORED_MATCHES).option("timestampFormat", fmt).json(folder)


# ---- selections -------------------------------------------------------------------------

def events_in_region_since(spark, root):
    """Current events of the configured region starting on or after the configured date."""
    return _listed_events(spark, root)


def events_by_ids(spark, root):
    """Current landed events whose ids are referenced by stored matches."""
    ids = _stored(spark, root, "matches").select(F.col("event_id").alias("id")).where(F.col("id").isNotNull())
    return selection.events_by_ids(_current_events(spark, root), ids)


def events_between(spark, root):
    """Current events held entirely within the configured date range."""
    return selection.events_between(_current_events(spark, root), RANGE_LO, RANGE_HI)


def teams_for_events(spark, root):
    """Current high-school teams attending any listed event (stored or landed matches)."""
    attend = selection.attendance(_stored(spark, root, "matches"),
                                  flatten.flatten_matches(_pages(spark, root, "matches")))
    teams = selection.current_teams(_pages(spark, root, "teams"))
    return selection.teams_for_events(teams, _listed_events(spark, root), attend, GRADES)


def matches_for_events(spark, root):
    """Current landed matches of the listed events in the configured division."""
    cur = selection.current_matches(_pages(spark, root, "matches"))
    return selection.children_for_events(cur, _listed_events(spark, root), MATCH_COLS, DIVISION)


def rankings_for_events(spark, root):
    """Current landed rankings of the listed events in the configured division."""
    cur = selection.current_rankings(_pages(spark, root, "rankings"))
    return selection.children_for_events(cur, _listed_events(spark, root), RANKING_COLS, DIVISION)


# ---- simple reports ---------------------------------------------------------------------

def event_labels(spark, root):
    """Display label 'MM/dd/yyyy name' for every stored event, numbered newest first."""
    return reports.event_labels(_stored(spark, root, "events"))


def event_matches(spark, root):
    """All stored matches of the configured event."""
    return reports.event_matches(_stored(spark, root, "matches"), CHOSEN_EVENT)


def formatted_tables(spark, root):
    """Stored event and match ids and times rendered as display text."""
    return reports.formatted_tables(_stored(spark, root, "events"), _stored(spark, root, "matches"))


def match_schedule(spark, root):
    """Each event's matches in playing order with team numbers and scores."""
    return reports.match_schedule(_stored(spark, root, "matches"))


def event_standings(spark, root):
    """Each event's official standings in rank order within its division."""
    return reports.event_standings(_stored(spark, root, "rankings"))


def ranking_summary(spark, root):
    """All-time totals and means of wins, losses and ranking points per team."""
    return reports.ranking_summary(_stored(spark, root, "rankings"))


def participants(spark, root):
    """Distinct teams that played in each event."""
    return alliances.participants(_stored(spark, root, "matches"))


def alliance_incidence(spark, root):
    """Member teams of each alliance of each stored match."""
    return alliances.alliance_incidence(_stored(spark, root, "matches"))


def alliance_scores(spark, root):
    """Own score, opposing score and margin of each alliance."""
    return alliances.alliance_scores(_stored(spark, root, "matches"))


def team_match_history(spark, root):
    """Every match of every team with partner, scores and result."""
    return alliances.team_match_history(_stored(spark, root, "matches"))


def head_to_head(spark, root):
    """Meetings and results of every pair of teams that faced each other."""
    return alliances.head_to_head(_stored(spark, root, "matches"))


def partner_stats(spark, root):
    """Matches, wins and mean score of every pair of alliance partners."""
    return alliances.partner_stats(_stored(spark, root, "matches"))


def high_score_leaders(spark, root):
    """The season's highest alliance scores, ties at the cut kept."""
    return reports.high_score_leaders(_stored(spark, root, "matches"))


def weekly_score_trend(spark, root):
    """Played matches, mean alliance score and mean margin per week."""
    return reports.weekly_score_trend(_stored(spark, root, "matches"))


def approx_score_quantiles(spark, root):
    """Median and 90th percentile of alliance scores per event from a mergeable sketch."""
    return reports.approx_score_quantiles(_stored(spark, root, "matches"))


def approx_distinct_teams(spark, root):
    """Distinct teams per event from an HLL sketch."""
    return reports.approx_distinct_teams(_stored(spark, root, "matches"))


def event_completeness(spark, root):
    """Whether each stored event's matches are all scored and its rankings final."""
    return reports.event_completeness(_stored(spark, root, "events"), _stored(spark, root, "matches"),
                                      _stored(spark, root, "rankings"))


def referential_orphans(spark, root):
    """Stored matches and rankings pointing at events or teams that are not stored."""
    return reports.referential_orphans(*[_stored(spark, root, k) for k in LISTINGS])


def region_season_summary(spark, root):
    """Teams, active teams, matches and mean wins per team region."""
    return reports.region_season_summary(_stored(spark, root, "teams"), _stored(spark, root, "matches"),
                                         _stored(spark, root, "rankings"))


# ---- ratings ----------------------------------------------------------------------------

def team_ratings(spark, root):
    """OPR, CCWM and DPR of every team at every event, all events in one job."""
    return _ratings(spark, root)


def opr(spark, root):
    """Offensive power rating per team and event."""
    return _ratings(spark, root).select("event_id", "team_id", "opr")


def ccwm(spark, root):
    """Winning-margin contribution per team and event."""
    return _ratings(spark, root).select("event_id", "team_id", "ccwm")


def dpr(spark, root):
    """Points allowed per team and event (OPR minus CCWM)."""
    return _ratings(spark, root).select("event_id", "team_id", "dpr")


def pooled_ratings(spark, root):
    """OPR, CCWM and DPR over the whole season as one least-squares system."""
    return solve_ratings(_stored(spark, root, "matches"), group_cols=[])


def rating_leaderboard(spark, root):
    """Per-event leaderboard of stored teams by OPR, labelled with name and organisation."""
    return _leaderboard(spark, root)


def ratings_with_ranks(spark, root):
    """Leaderboard rows beside the official ranking of the same team at the same event."""
    return _ratings_with_ranks(spark, root)


def comparison_series(spark, root):
    """Chart points: average points against rank, against OPR, and rank against OPR."""
    return reports.comparison_series(_ratings_with_ranks(spark, root))


def rating_residuals(spark, root):
    """How well per-event OPR reproduces alliance scores (RMSE, largest error)."""
    m = _stored(spark, root, "matches")
    return analysis.rating_residuals(m, solve_ratings(m))


def rank_rating_correlation(spark, root):
    """Spearman correlation of official rank and OPR per event."""
    return analysis.rank_rating_correlation(_ratings_with_ranks(spark, root))


def team_rating_history(spark, root):
    """Each team's ratings from event to event, with the change since its previous event."""
    return reports.team_rating_history(_ratings(spark, root), _stored(spark, root, "events"))


def top_teams_by_region(spark, root):
    """The ten best teams of each region by mean event OPR."""
    return reports.top_teams_by_region(_ratings(spark, root), _stored(spark, root, "teams"))


def season_leaderboard(spark, root):
    """All stored teams placed by season-wide pooled OPR."""
    return reports.season_leaderboard(pooled_ratings(spark, root), _stored(spark, root, "teams"))


def event_overview(spark, root):
    """One row per event: size, play, mean score and its top team by OPR."""
    labelled = reports.labelled_ratings(_ratings(spark, root), _stored(spark, root, "teams"))
    return reports.event_overview(_stored(spark, root, "events"), _stored(spark, root, "matches"), labelled)


def elimination_prediction(spark, root):
    """How often qualification OPR picks elimination winners, per event."""
    m = _stored(spark, root, "matches")
    return analysis.elimination_prediction(m, solve_ratings(m.where(F.col("round") == 2)))


def division_ratings(spark, root):
    """OPR, CCWM and DPR per (event, division): one least-squares system per division."""
    return solve_ratings(_stored(spark, root, "matches"), group_cols=["event_id", "division_id"])


def upset_report(spark, root):
    """Elimination matches won by the alliance with the lower summed qualification OPR."""
    m = _stored(spark, root, "matches")
    return analysis.upset_report(m, solve_ratings(m.where(F.col("round") == 2)))


def standings_from_matches(spark, root):
    """Standings recomputed from qualification results beside the official ones."""
    return analysis.standings_from_matches(_stored(spark, root, "matches"), _stored(spark, root, "rankings"))


def team_play_components(spark, root):
    """Connected groups of teams linked by shared matches."""
    return analysis.team_play_components(_stored(spark, root, "matches"))


def rating_uncertainty(spark, root):
    """OPR of every team at every event with its standard error, to tell real differences from chance."""
    return uncertainty.rating_uncertainty(_stored(spark, root, "matches"))


def robust_ratings(spark, root):
    """OPR of every team at every event beside one that disqualified or freak scores hardly move."""
    return robust.robust_ratings(_stored(spark, root, "matches"))


def suspect_scores(spark, root):
    """Every alliance's score against what its event's other results predict, to find wrong or spoilt scores."""
    return uncertainty.suspect_scores(_stored(spark, root, "matches"))


def match_forecast(spark, root):
    """Expected scores of every match still to be played, from ratings over played matches."""
    m = _stored(spark, root, "matches")
    return season.match_forecast(m, solve_ratings(m.where(alliances.played(m))))


def rating_stability(spark, root):
    """How far each team's OPR moves when the event's last qualification day is left out."""
    m = season.qualification_days(_stored(spark, root, "matches"), _stored(spark, root, "events"))
    return season.rating_stability(solve_ratings(m), solve_ratings(m.where(F.col("day") < F.col("last_day"))))


def win_ratings(spark, root):
    """Every team's strength by whom it beat and lost to over the whole season."""
    season_long = _stored(spark, root, "matches").withColumn("season", F.lit(0))
    return strengths.win_strengths(season_long, "season").select("team_id", "matches", "strength")


def standings_forecast(spark, root):
    """Expected final wins, place and chance to finish first in every division still in play."""
    return strengths.standings_forecast(_stored(spark, root, "matches"), win_ratings(spark, root))


def forecast_backtest(spark, root):
    """Month by month, how well strengths learned from earlier matches predict the winners."""
    return strengths.forecast_backtest(_stored(spark, root, "matches"))


def schedule_conflicts(spark, root):
    """Matches that need the same team or field at overlapping times."""
    return season.schedule_conflicts(_stored(spark, root, "matches"), MATCH_MINUTES)


def alliance_selection(spark, root):
    """Expected elimination alliances: teams pick partners in order of rank by highest qualification OPR."""
    qualification = _stored(spark, root, "matches").where("round = 2 and scored")
    return season.alliance_selection(solve_ratings(qualification), _stored(spark, root, "rankings"))


def schedule_strength(spark, root):
    """Mean OPR of each team's partners and opponents in qualification."""
    return season.schedule_strength(_stored(spark, root, "matches"), _ratings(spark, root))


def team_overview(spark, root):
    """Every stored team's season in one row: events, record, scoring, best rank and best OPR."""
    return season.team_overview(_stored(spark, root, "teams"), _stored(spark, root, "matches"),
                                _stored(spark, root, "rankings"), _ratings(spark, root))


def team_rating_trend(spark, root):
    """Points a day by which each team's event OPR rises or falls over the season."""
    return season.team_rating_trend(_ratings(spark, root), _stored(spark, root, "events"))


# ---- quality ----------------------------------------------------------------------------

def page_validation(spark, root):
    """Envelope checks of every landed page; failing pages are quarantined, the others merged into new tables."""
    return checked_load.load_valid_pages(spark, _all_pages(spark, root), {k: _stored(spark, root, k) for k in LISTINGS},
                                         new_run_folder(spark, "checked-pages"))


def match_quality_quarantine(spark, root):
    """Failed checks of landed match records, which are quarantined; the others are merged into a new table."""
    return checked_load.load_clean_matches(spark, _pages(spark, root, "matches"), _stored(spark, root, "matches"),
                                           new_run_folder(spark, "checked-matches"))


def duplicate_record_audit(spark, root):
    """Records landed more than once: occurrences, pages and distinct versions."""
    return quality.duplicate_record_audit(_all_pages(spark, root))


def landing_lag(spark, root):
    """Seconds from each match page's newest update to its landing."""
    return quality.landing_lag(_pages(spark, root, "matches"))


# ---- merges and history -----------------------------------------------------------------

def _merge_job(spark, root, listing, cols, by_updated, label):
    stored = _stored(spark, root, listing)
    landed = flatten.FLATTENERS[listing](_pages(spark, root, listing))
    merged = versions.merge_by_id(stored, landed, cols, by_updated=by_updated)
    table = VersionedTable(spark, new_run_folder(spark, label), schemas.STORED[f"stored_{listing}"])
    return table.read(table.write(merged))


def merge_matches(spark, root):
    """Stored matches upserted with every landed version (newest update wins), written as a new version."""
    return _merge_job(spark, root, "matches", MATCH_COLS, True, "matches")


def merge_events(spark, root):
    """Stored events upserted with landed versions (latest landing wins), written as a new version."""
    return _merge_job(spark, root, "events", EVENT_COLS, False, "events")


def merge_teams(spark, root):
    """Stored teams upserted with landed versions, written as a new version."""
    return _merge_job(spark, root, "teams", TEAM_COLS, False, "teams")


def merge_rankings(spark, root):
    """Stored rankings upserted with landed versions, written as a new version."""
    return _merge_job(spark, root, "rankings", RANKING_COLS, False, "rankings")


def snapshot_as_of(spark, root):
    """The matches table as it stood at the configured moment."""
    stored = _stored(spark, root, "matches")
    landed = flatten.flatten_matches(_pages(spark, root, "matches"))
    landed = landed.where(F.col("landed_at") <= selection.ts_literal(SNAPSHOT_AT))
    return versions.merge_by_id(stored, landed, MATCH_COLS, by_updated=True)


def match_versions(spark, root):
    """Every version of every match with the time span in which it was current."""
    return timeline.match_versions(_stored(spark, root, "matches"), flatten.flatten_matches(_pages(spark, root, "matches")))


def pre_match_form(spark, root):
    """Each team's season record and latest official rank as known before each of its matches."""
    matches = versions.merge_by_id(_stored(spark, root, "matches"), flatten.flatten_matches(_pages(spark, root, "matches")),
                                   MATCH_COLS, by_updated=True)
    return timeline.pre_match_form(matches, flatten.flatten_rankings(_pages(spark, root, "rankings")))


def match_change_feed(spark, root):
    """Matches a merge would insert or change, with old and new scores."""
    from scoutbook.operators.history import change_feed
    stored = _stored(spark, root, "matches")
    landed = flatten.flatten_matches(_pages(spark, root, "matches"))
    return change_feed(stored, versions.merge_by_id(stored, landed, MATCH_COLS, by_updated=True))


def score_corrections(spark, root):
    """Matches whose scored result changed between versions: first and final scores."""
    from scoutbook.operators.history import score_corrections as corrections
    return corrections(_stored(spark, root, "matches"), flatten.flatten_matches(_pages(spark, root, "matches")))


def stored_drift(spark, root):
    """Stored rows that differ from their current landed version, counted per table and column."""
    from scoutbook.operators.history import column_drift
    out = None
    for listing in LISTINGS:
        cols = schemas.columns(schemas.STORED[f"stored_{listing}"])
        drift = column_drift(_stored(spark, root, listing), flatten.FLATTENERS[listing](_pages(spark, root, listing)),
                             cols, by_updated=listing == "matches")
        drift = drift.select(F.lit(f"stored_{listing}").alias("table_name"), "*")
        out = drift if out is None else out.unionByName(drift)
    return out


def event_summary_refresh(spark, root):
    """Landed pages to every event's summary: tables refreshed, teams rated, set beside official ranks and earlier OPR."""
    teams, matches = merge_teams(spark, root), merge_matches(spark, root)
    rated = reports.labelled_ratings(solve_ratings(matches), teams)
    ranked = reports.ratings_with_ranks(rated, merge_rankings(spark, root))
    labels = merge_events(spark, root).select(F.col("id").alias("event_id"),
                                              event_label(F.col("start"), F.col("name")).alias("event_label"))
    before = _ratings(spark, root).select("event_id", "team_id", F.col("opr").alias("previous_opr"))
    summary = (ranked.join(labels, "event_id", "left").join(before, ["event_id", "team_id"], "left")
               .select("event_id", "team_id", "ranking_id", "event_label", "division_id", "number", "team_name", "rank",
                       "average_points", "opr", "dpr", "ccwm", "previous_opr"))
    folder = new_run_folder(spark, "event-summary")
    summary.write.parquet(folder)
    return spark.read.schema(summary.schema).parquet(folder)


# ---- sync -------------------------------------------------------------------------------

def event_sync_status(spark, root):
    """Settled, upcoming or in-window status of each stored event at the configured clock."""
    return sync.event_sync_status(_stored(spark, root, "events"), AS_OF, GRACE_DAYS)


def skip_matches(spark, root):
    """Events whose matches need no reload."""
    return sync.skip_children(spark, tables.read_optional(spark, root, "stored_events"),
                              tables.read_optional(spark, root, "stored_matches"), AS_OF, GRACE_DAYS)


def skip_rankings(spark, root):
    """Events whose rankings need no reload."""
    return sync.skip_children(spark, tables.read_optional(spark, root, "stored_events"),
                              tables.read_optional(spark, root, "stored_rankings"), AS_OF, GRACE_DAYS)


def sync_plan(spark, root):
    """Listed events whose matches or rankings must be reloaded."""
    return sync.sync_plan(_listed_events(spark, root), skip_matches(spark, root), skip_rankings(spark, root))


def dimension_sync_check(spark, root):
    """Whether events and teams must be reloaded, by comparing listed and stored counts."""
    return sync.dimension_sync_check(spark, _listed_events(spark, root),
                                     tables.read_optional(spark, root, "stored_events"))


def incremental_sync(spark, root):
    """The whole sync: plan against stored state, then write new versions of the four tables."""
    base = new_run_folder(spark, "sync")
    out = {k: VersionedTable(spark, f"{base}/{k}", schemas.STORED[f"stored_{k}"]) for k in LISTINGS}
    stored = {k: tables.read_optional(spark, root, f"stored_{k}") for k in LISTINGS}
    res = sync.incremental_sync(spark, _all_pages(spark, root), stored, out, AS_OF, REGION, SINCE,
                                DIVISION, GRADES, GRACE_DAYS)
    return res.checkpoint()


# ---- streaming --------------------------------------------------------------------------

def _stream(spark, root, listing, maintainer=None):
    base = new_run_folder(spark, f"stream-{listing}")
    schema, by_updated = refresh.LISTING_COLS[listing]
    log = UpsertLog(spark, f"{base}/table", schema, by_updated)
    initial = _stored(spark, root, listing)
    derived = None
    if maintainer is not None:
        derived = maintainer(spark, f"{base}/derived")
        derived.initialise(initial)
    refresh.run_upsert_stream(spark, tables.table_path(root, schemas.PAGE_TABLES[listing]), listing, initial,
                              log, f"{base}/checkpoint", after_batch=derived)
    return (derived or log).current()


def streaming_refresh(spark, root):
    """Stream of landed match pages upserted into the matches table; returns the final table."""
    return _stream(spark, root, "matches")


def streaming_rankings_refresh(spark, root):
    """Stream of landed ranking pages upserted into the rankings table."""
    return _stream(spark, root, "rankings")


def streaming_ratings(spark, root):
    """Per-event ratings kept current as match pages stream in, from running sums of each event's matches."""
    return _stream(spark, root, "matches", refresh.RatingsMaintainer)


def streaming_daily_scores(spark, root):
    """Daily played-match counts and scoring kept current from the match stream."""
    return _stream(spark, root, "matches", refresh.DailyScoresMaintainer)
