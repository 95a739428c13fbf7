"""Ready-to-run jobs: each takes a Spark session and a feed folder and returns a DataFrame.

The feed folder holds the four raw feeds (`schedule`, `rosters`,
`box_scores`, `play_events`) as Parquet. Jobs that write files put them in
a folder below the session's shared checkpoint folder
(`spark.checkpoint.dir`), so every executor and the driver see the same
output.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.plans import cleaning, documents, game_flow, gold, pipeline, quality, recovery, reports, views
from hoopflow.plans import dimensions as dims
from hoopflow.plans import team_ratings as ratings
from hoopflow.plans import win_probability as chances
from hoopflow.plans.layers import Layers
from hoopflow.plans.lookups import affiliation_lookup, contains_lookup, position_lookup
from hoopflow.plans.player_impact import player_impact as estimate_impact
from hoopflow.plans.projection import project_season as play_out_season
from hoopflow.plans.similar_players import similar_players as nearest_seasons
from hoopflow.plans.schemas import conform, silver_schema
from hoopflow.plans.silver import backfill_scores as fill_scores
from hoopflow.plans.silver import silver_team_totals, valid_games
from hoopflow.session import output_dir
from hoopflow.sources.documents import scan_with_lineage as scan_folder
from hoopflow.sources.documents import single_game_documents
from hoopflow.sources.feeds import read_feed
from hoopflow.streaming import scoreboard
from hoopflow.streaming.events import ingest_play_events


def _layers(spark: SparkSession, feed_dir: str) -> Layers:
    return Layers(spark, feed_dir)


def _feed(spark: SparkSession, feed_dir: str, name: str) -> DataFrame:
    return read_feed(spark, feed_dir, name)


def _run_dir(spark: SparkSession, label: str, feed_dir: str, fresh: bool = False) -> str:
    """Output folder for a job over `feed_dir`: stable per feed folder, or fresh per run."""
    key = hashlib.sha1(os.path.abspath(feed_dir).encode()).hexdigest()[:12]
    parts = [label, key] + ([uuid.uuid4().hex[:12]] if fresh else [])
    return output_dir(spark, *parts)


# --- silver tables and dimensions ------------------------------------------------


def silver_games(spark, feed_dir):
    return _layers(spark, feed_dir).games


def silver_players(spark, feed_dir):
    return _layers(spark, feed_dir).players


def silver_team_totals_job(spark, feed_dir):
    return _layers(spark, feed_dir).gameteamtotals


def silver_player_boxscore(spark, feed_dir):
    return _layers(spark, feed_dir).playerboxscore


def silver_play_by_play(spark, feed_dir):
    return _layers(spark, feed_dir).pbp


def dim_positions(spark, feed_dir):
    return _layers(spark, feed_dir).positions


def dim_countries(spark, feed_dir):
    return _layers(spark, feed_dir).countries


def dim_affiliations(spark, feed_dir):
    return _layers(spark, feed_dir).affiliationtypes


def dim_event_types(spark, feed_dir):
    return _layers(spark, feed_dir).event_types


def dim_event_actions(spark, feed_dir):
    return _layers(spark, feed_dir).event_actions


def dim_venues(spark, feed_dir):
    return _layers(spark, feed_dir).venues


def dim_teams(spark, feed_dir):
    return _layers(spark, feed_dir).teams


def dim_draft_picks(spark, feed_dir):
    return _layers(spark, feed_dir).draftpicks


def decode_codes(spark, feed_dir):
    L = _layers(spark, feed_dir)
    return reports.decode_codes(L.games, L.gametypes, L.status_codes)


def flatten_team_stats(spark, feed_dir):
    return documents.flatten_team_stats(_feed(spark, feed_dir, "box_scores"))


def flatten_player_stats(spark, feed_dir):
    return documents.flatten_player_stats(_feed(spark, feed_dir, "box_scores"))


# --- gold tables ---------------------------------------------------------------


def gold_team_games(spark, feed_dir):
    return _layers(spark, feed_dir).gold_games


def gold_game_summary(spark, feed_dir):
    return _layers(spark, feed_dir).gold_game_summary


def gold_player_info(spark, feed_dir):
    return _layers(spark, feed_dir).gold_player_info


def gold_player_boxscore(spark, feed_dir):
    return _layers(spark, feed_dir).gold_player_boxscore


def player_season_averages(spark, feed_dir):
    return _layers(spark, feed_dir).gold_player_averages


def team_standings(spark, feed_dir):
    L = _layers(spark, feed_dir)
    return gold.team_standings(L.gold_games, L.teams)


# --- reports -----------------------------------------------------------------------


def games_by_type(spark, feed_dir, game_type_id: int = 3):
    return reports.games_by_type(_layers(spark, feed_dir).gold_games, game_type_id)


def team_games(spark, feed_dir, abbreviation: str = reports.FOCUS_TEAM_ABBREVIATION, side: str = "all"):
    rows = reports.team_games(_layers(spark, feed_dir).gold_games, abbreviation, side)
    return rows.select("game_id", "team_id", "is_home", "pts", "opp_pts")


def team_roster(spark, feed_dir, abbreviation: str = reports.FOCUS_TEAM_ABBREVIATION):
    rows = reports.team_roster(_layers(spark, feed_dir).gold_player_info, abbreviation)
    return rows.select("player_id", "full_name", "last_name", "position_code", "jersey_num")


def team_player_stats(spark, feed_dir, team_id: int = reports.FOCUS_TEAM_ID):
    rows = reports.team_player_stats(_layers(spark, feed_dir).gold_player_boxscore, team_id)
    return rows.select("game_id", "player_id", "pts", "minutes")


def filter_team(spark, feed_dir, team=reports.FOCUS_TEAM_ABBREVIATION):
    return reports.filter_team(_feed(spark, feed_dir, "schedule"), team)


def game_outcomes(spark, feed_dir):
    return reports.game_outcomes(_layers(spark, feed_dir).gold_game_summary)


def player_profiles(spark, feed_dir):
    return reports.player_profiles(_layers(spark, feed_dir).gold_player_info)


def box_score_report(spark, feed_dir, game_id=None, team_id=None, starters_only: bool = False):
    L = _layers(spark, feed_dir)
    rows = reports.box_score_report(L.playerboxscore, L.players, L.teams, game_id, team_id, starters_only)
    return rows.select(
        "game_id", "team_id", "player_id", "player_name", "starter", "minutes", "pts", "reb", "ast",
        "fg", "fg_pct", "fg3", "fg3_pct", "ft", "ft_pct",
    )


def team_season_averages(spark, feed_dir, team_id: int = reports.FOCUS_TEAM_ID):
    L = _layers(spark, feed_dir)
    rows = reports.team_season_averages(L.gold_player_averages, L.gold_player_info, team_id)
    return rows.select("player_id", "season", "full_name", "position_code", "gp", "ppg", "rpg", "apg", "fg_pct")


def box_score_totals(spark, feed_dir, starters_only: bool = False):
    return reports.box_score_totals(_layers(spark, feed_dir).playerboxscore, starters_only)


def team_comparison(spark, feed_dir):
    L = _layers(spark, feed_dir)
    return reports.team_comparison(L.playerboxscore, L.games)


def team_counts(spark, feed_dir):
    L = _layers(spark, feed_dir)
    return reports.team_counts(L.teams, L.games, L.players)


def league_averages(spark, feed_dir):
    return documents.league_averages(flatten_player_stats(spark, feed_dir))


def player_performance(spark, feed_dir):
    return documents.player_performance(flatten_player_stats(spark, feed_dir))


def distinct_facets(spark, feed_dir):
    L = _layers(spark, feed_dir)
    return reports.distinct_facets(L.gold_game_summary, L.gold_player_info)


def stat_leaders(spark, feed_dir):
    L = _layers(spark, feed_dir)
    report = reports.box_score_report(L.playerboxscore, L.players, L.teams)
    return reports.stat_leaders(report)


def player_game_log(spark, feed_dir):
    L = _layers(spark, feed_dir)
    return reports.player_game_log(L.gold_player_boxscore, L.games, L.teams)


def player_recent_form(spark, feed_dir):
    return reports.player_recent_form(player_game_log(spark, feed_dir))


def recent_results(spark, feed_dir):
    return reports.recent_results(_layers(spark, feed_dir).gold_games)


def search_games(spark, feed_dir, home_team=None, away_team=None, game_date=None):
    L = _layers(spark, feed_dir)
    return reports.search_games(L.gold_game_summary, L.status_codes, home_team, away_team, game_date)


def game_recap(spark, feed_dir, period=None, scoring_only: bool = False):
    return reports.game_recap(_layers(spark, feed_dir).pbp, period, scoring_only)


def player_actions(spark, feed_dir, action_class=None):
    L = _layers(spark, feed_dir)
    return reports.player_actions(L.pbp, L.gold_player_info, L.games, action_class)


def top_scorers(spark, feed_dir, team_id: int = reports.FOCUS_TEAM_ID):
    L = _layers(spark, feed_dir)
    return reports.top_scorers(reports.team_season_averages(L.gold_player_averages, L.gold_player_info, team_id))


def top_performances(spark, feed_dir):
    return documents.top_performances(flatten_player_stats(spark, feed_dir))


def standings_by_win_pct(spark, feed_dir):
    rows = reports.standings_by_win_pct(team_standings(spark, feed_dir))
    return rows.select("team_id", "season", "wins", "losses", "win_pct")


# --- games, ratings and predictions ----------------------------------------------


def game_lead_changes(spark, feed_dir):
    return game_flow.game_lead_changes(_layers(spark, feed_dir).pbp)


def reconcile_game_points(spark, feed_dir):
    L = _layers(spark, feed_dir)
    return game_flow.reconcile_game_points(L.schedule, L.games, L.gameteamtotals, L.playerboxscore, L.pbp)


def player_shooting_splits(spark, feed_dir):
    L = _layers(spark, feed_dir)
    return game_flow.player_shooting_splits(L.pbp, L.event_types, L.games)


def player_outliers(spark, feed_dir, threshold: float = 3.0):
    return game_flow.player_outliers(_layers(spark, feed_dir).playerboxscore, threshold)


def lineup_ratings(spark, feed_dir):
    L = _layers(spark, feed_dir)
    return game_flow.lineup_ratings(game_flow.lineup_stints(L.pbp_few_columns, L.event_actions, L.playerboxscore, L.games), L.games)


def team_ratings(spark, feed_dir):
    return ratings.team_ratings(_layers(spark, feed_dir).games)


def win_probability(spark, feed_dir):
    L = _layers(spark, feed_dir)
    return chances.win_probability(L.pbp_few_columns, L.games)


def project_season(spark, feed_dir):
    return play_out_season(_layers(spark, feed_dir).games)


def player_impact(spark, feed_dir, penalty: float = 100.0):
    L = _layers(spark, feed_dir)
    return estimate_impact(L.playerboxscore, L.games, penalty)


def similar_players(spark, feed_dir):
    return nearest_seasons(gold.unrounded_season_averages(_layers(spark, feed_dir).gold_player_boxscore))


def team_efficiency(spark, feed_dir):
    return reports.team_efficiency(_layers(spark, feed_dir).gold_games)


def schedule_conflicts(spark, feed_dir, min_hours: float = 3.0):
    return quality.schedule_conflicts(_layers(spark, feed_dir).games, min_hours)


def recover_box_scores(spark, feed_dir):
    L = _layers(spark, feed_dir)
    return recovery.recover_box_scores(L.games, L.playerboxscore, L.pbp, L.event_types, L.event_actions)


# --- column cleaning --------------------------------------------------------------


def playing_minutes(spark, feed_dir):
    return cleaning.playing_minutes(flatten_player_stats(spark, feed_dir))


def roster_heights(spark, feed_dir):
    return cleaning.roster_heights(_feed(spark, feed_dir, "rosters"))


def roster_jerseys(spark, feed_dir):
    return cleaning.roster_jerseys(_feed(spark, feed_dir, "rosters"))


def score_columns(spark, feed_dir):
    return cleaning.score_columns(_feed(spark, feed_dir, "play_events"))


def normalize_countries(spark, feed_dir):
    return cleaning.normalize_countries(_feed(spark, feed_dir, "rosters"))


def normalize_actions(spark, feed_dir):
    return cleaning.normalize_actions(_feed(spark, feed_dir, "play_events"))


def classify_game_types(spark, feed_dir):
    return cleaning.classify_game_types(_feed(spark, feed_dir, "schedule"))


def team_full_names(spark, feed_dir, names=None):
    return cleaning.team_full_names(spark, _layers(spark, feed_dir).schedule, names)


def hash_keys(spark, feed_dir):
    return dims.venue_keys(_feed(spark, feed_dir, "schedule"))


def game_times(spark, feed_dir):
    return cleaning.game_times(_feed(spark, feed_dir, "schedule"))


def player_ages(spark, feed_dir, season: int = 2024):
    return cleaning.player_ages(_feed(spark, feed_dir, "rosters"), season)


def shooting_efficiency(spark, feed_dir):
    return documents.shooting_efficiency(flatten_player_stats(spark, feed_dir))


def repair_ranges(spark, feed_dir):
    return cleaning.repair_ranges(_feed(spark, feed_dir, "rosters"))


def coerce_integers(spark, feed_dir):
    return cleaning.coerce_integers(_feed(spark, feed_dir, "rosters"))


def clean_numeric(spark, feed_dir):
    return cleaning.clean_team_stats(_feed(spark, feed_dir, "box_scores"))


def first_non_null(spark, feed_dir):
    return cleaning.first_non_null(_feed(spark, feed_dir, "rosters"))


def standardize_columns(spark, feed_dir):
    rosters = _feed(spark, feed_dir, "rosters")
    return cleaning.standardize_columns(rosters, {"position": ["position", "POSITION", "pos"]})


def conform_schema(spark, feed_dir):
    return conform(cleaning.roster_as_players(_feed(spark, feed_dir, "rosters")), silver_schema("players"))


def drop_invalid_keys(spark, feed_dir):
    kept, _ = cleaning.drop_invalid_keys(_feed(spark, feed_dir, "play_events"))
    return kept


def dropped_event_count(spark, feed_dir):
    _, dropped = cleaning.drop_invalid_keys(_feed(spark, feed_dir, "play_events"))
    return dropped


# --- lookups and backfills ------------------------------------------------------------


def lookup_contains(spark, feed_dir):
    L = _layers(spark, feed_dir)
    return contains_lookup(L.rosters, "country", L.countries, "country_name", "country_id")


def lookup_position(spark, feed_dir):
    L = _layers(spark, feed_dir)
    return position_lookup(L.rosters, "position", L.positions)


def lookup_affiliation(spark, feed_dir):
    L = _layers(spark, feed_dir)
    return affiliation_lookup(L.rosters, "lastAffiliation", L.affiliationtypes)


def backfill_scores(spark, feed_dir):
    L = _layers(spark, feed_dir)
    g = valid_games(L.schedule).select(
        "game_id",
        F.col("homeTeam_score").try_cast("smallint").alias("home_points"),
        F.col("awayTeam_score").try_cast("smallint").alias("away_points"),
    )
    return fill_scores(g, L.gameteamtotals)


def backfill_positions(spark, feed_dir):
    return _layers(spark, feed_dir).playerboxscore.select("game_id", "player_id", "position_id")


# --- quality -------------------------------------------------------------------


def check_primary_key(spark, feed_dir):
    return quality.check_primary_key(_feed(spark, feed_dir, "play_events"), ["gameId", "actionNumber"])


def check_foreign_key(spark, feed_dir):
    return quality.check_foreign_key(
        _feed(spark, feed_dir, "play_events"), "gameId", _feed(spark, feed_dir, "schedule"), "gameId"
    )


def validate_silver(spark, feed_dir, fail: bool = False):
    """Key violations of the silver tables; with `fail`, any of them raises an error that lists them all."""
    report = quality.validate_silver(_layers(spark, feed_dir).silver_tables())
    if fail:
        quality.raise_on_findings(report, "silver validation")
    return report


def validate_gold(spark, feed_dir, fail: bool = False):
    """Gold rows without a game or team in the silver tables; `fail` as in `validate_silver`."""
    L = _layers(spark, feed_dir)
    report = quality.validate_gold(L.gold_games, L.gold_player_boxscore, L.games, L.teams)
    if fail:
        quality.raise_on_findings(report, "gold validation")
    return report


def audit_references(spark, feed_dir):
    L = _layers(spark, feed_dir)
    return quality.audit_references({**L.silver_tables(), **L.gold_tables()})


def quality_summary(spark, feed_dir):
    return quality.quality_summary(_feed(spark, feed_dir, "rosters"), ["playerId", "teamId", "firstName", "lastName"])


def _raw_feeds(spark, feed_dir):
    return {n: _feed(spark, feed_dir, n) for n in ("schedule", "rosters", "box_scores", "play_events")}


def profile_columns(spark, feed_dir):
    return quality.profile_tables(_raw_feeds(spark, feed_dir))


def approx_profile_columns(spark, feed_dir):
    return quality.profile_tables(_raw_feeds(spark, feed_dir), approximate=True)


def value_frequencies(spark, feed_dir):
    feeds = _raw_feeds(spark, feed_dir)
    return quality.value_frequencies({n: feeds[n] for n in ("schedule", "rosters", "play_events")})


def numeric_summary(spark, feed_dir):
    return quality.numeric_summary(
        {
            "play_events": (_feed(spark, feed_dir, "play_events"), ["shotDistance", "x", "y", "period"]),
            "rosters": (_feed(spark, feed_dir, "rosters"), ["seasonExperience"]),
        }
    )


def rows_with_nulls(spark, feed_dir):
    return quality.rows_with_nulls(_feed(spark, feed_dir, "rosters"))


# --- sources, sinks and full jobs --------------------------------------------------


def scan_game_documents(spark, feed_dir):
    return single_game_documents(_feed(spark, feed_dir, "box_scores"))


def scan_with_lineage(spark, feed_dir, pattern: str = "play_events*.parquet"):
    rows, _ = scan_folder(spark, feed_dir, pattern)
    return rows


def export_box_scores_csv(spark, feed_dir, team_id=None, starters_only: bool = False, folder: str | None = None):
    """Export box-score lines as CSV to `folder`, replacing it; without one, to a new folder of the shared space."""
    folder = folder or _run_dir(spark, "exports", feed_dir, fresh=True)
    return pipeline.export_box_scores_csv(_layers(spark, feed_dir), folder, team_id, starters_only)


def build_silver_layer(spark, feed_dir, strict: bool = False):
    return pipeline.build_silver_layer(_layers(spark, feed_dir), _run_dir(spark, "layers", feed_dir), strict=strict)


def build_gold_layer(spark, feed_dir, strict: bool = False):
    return pipeline.build_gold_layer(_layers(spark, feed_dir), _run_dir(spark, "layers", feed_dir), strict)


def build_layers(spark, feed_dir, strict: bool = False):
    return pipeline.build_layers(spark, feed_dir, _run_dir(spark, "layers", feed_dir), strict)


def publish_tables(spark, feed_dir, mode: str = "replace", database: str = "hoopflow", folder: str | None = None):
    """Publish every silver and gold table into a catalog database, by default `hoopflow`.

    The files lie in `folder`, by default one of the database's own below the shared folder, where later
    sessions find them again.
    """
    L = _layers(spark, feed_dir)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    folder = folder or output_dir(spark, "catalog", database)
    with pipeline.kept_for_gold(L):
        return pipeline.publish_tables(spark, {**L.silver_tables(), **L.gold_tables()}, mode, database, folder)


def sql_over_views(spark, feed_dir, season: int = 2024):
    views.register_views(_layers(spark, feed_dir))
    return views.answer(spark, views.SEASON_RECORD_SQL, {"season": season})


def stream_play_events(spark, feed_dir, work_dir: str | None = None):
    """Stream the event files into the silver event table and return it.

    A later call over the same feed folder resumes from the checkpoint and reads new files only. `work_dir`
    holds checkpoint and tables; without one, it lies below the shared folder.
    """
    work_dir = work_dir or _run_dir(spark, "streams", feed_dir)
    return ingest_play_events(spark, os.path.join(feed_dir, "play_events*.parquet"), work_dir)


def live_scoreboard(spark, feed_dir, work_dir: str | None = None):
    """Stream the event files into a scoreboard and return it; resumes and keeps its files as `stream_play_events` does."""
    work_dir = work_dir or _run_dir(spark, "scoreboard", feed_dir)
    return scoreboard.live_scoreboard(spark, os.path.join(feed_dir, "play_events*.parquet"), work_dir)


__all__ = [n for n in dir() if not n.startswith("_") and callable(globals()[n]) and globals()[n].__module__ == __name__]
