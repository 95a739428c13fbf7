"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from hoopflow import jobs
from hoopflow.plans import cleaning, dimensions, documents, gold, quality, reports, silver
from hoopflow.sources import documents as source_documents
from tests.oracle import data_dir, mismatch

CASES = [
    ("team_standings", jobs.team_standings, gold.TEAM_STANDINGS_SQL),
    ("player_season_averages", jobs.player_season_averages, gold.PLAYER_SEASON_AVERAGES_SQL),
    ("league_averages", jobs.league_averages, documents.LEAGUE_AVERAGES_SQL),
    ("top_performances", jobs.top_performances, documents.TOP_PERFORMANCES_SQL),
    ("shooting_efficiency", jobs.shooting_efficiency, documents.SHOOTING_EFFICIENCY_SQL),
    ("player_performance", jobs.player_performance, documents.PLAYER_PERFORMANCE_SQL),
    ("classify_game_types", jobs.classify_game_types, cleaning.CLASSIFY_GAME_TYPES_SQL),
    ("roster_jerseys", jobs.roster_jerseys, cleaning.ROSTER_JERSEYS_SQL),
    ("normalize_countries", jobs.normalize_countries, cleaning.NORMALIZE_COUNTRIES_SQL),
    ("playing_minutes", jobs.playing_minutes, cleaning.PLAYING_MINUTES_SQL),
    ("score_columns", jobs.score_columns, cleaning.SCORE_COLUMNS_SQL),
    ("repair_ranges", jobs.repair_ranges, cleaning.REPAIR_RANGES_SQL),
    ("first_non_null", jobs.first_non_null, cleaning.FIRST_NON_NULL_SQL),
    ("hash_keys", jobs.hash_keys, dimensions.HASH_KEYS_SQL),
    ("dim_event_types", jobs.dim_event_types, dimensions.DIM_EVENT_TYPES_SQL),
    ("dim_countries", jobs.dim_countries, dimensions.DIM_COUNTRIES_SQL),
    ("dim_affiliations", jobs.dim_affiliations, dimensions.DIM_AFFILIATIONS_SQL),
    ("check_primary_key", jobs.check_primary_key, quality.CHECK_PRIMARY_KEY_SQL),
    ("check_foreign_key", jobs.check_foreign_key, quality.CHECK_FOREIGN_KEY_SQL),
    ("rows_with_nulls", jobs.rows_with_nulls, quality.ROWS_WITH_NULLS_SQL),
    ("silver_team_totals", jobs.silver_team_totals_job, silver.SILVER_TEAM_TOTALS_SQL),
    ("dim_venues", jobs.dim_venues, dimensions.DIM_VENUES_SQL),
    ("dim_draft_picks", jobs.dim_draft_picks, dimensions.DIM_DRAFT_PICKS_SQL),
    ("box_score_totals", jobs.box_score_totals, reports.BOX_SCORE_TOTALS_SQL),
    ("filter_team", jobs.filter_team, reports.FILTER_TEAM_SQL),
    ("drop_invalid_keys", jobs.drop_invalid_keys, cleaning.DROP_INVALID_KEYS_SQL),
    ("game_outcomes", jobs.game_outcomes, reports.GAME_OUTCOMES_SQL),
    ("roster_heights", jobs.roster_heights, cleaning.ROSTER_HEIGHTS_SQL),
    ("game_times", jobs.game_times, cleaning.GAME_TIMES_SQL),
    ("player_ages", jobs.player_ages, cleaning.PLAYER_AGES_SQL),
    ("recent_results", jobs.recent_results, reports.RECENT_RESULTS_SQL),
    ("team_comparison", jobs.team_comparison, reports.TEAM_COMPARISON_SQL),
    ("gold_game_summary", jobs.gold_game_summary, gold.GOLD_GAME_SUMMARY_SQL),
    ("gold_team_games", jobs.gold_team_games, gold.GOLD_TEAM_GAMES_SQL),
    ("dim_teams", jobs.dim_teams, dimensions.DIM_TEAMS_SQL),
    ("team_counts", jobs.team_counts, reports.TEAM_COUNTS_SQL),
    ("games_by_type", jobs.games_by_type, reports.GAMES_BY_TYPE_SQL),
    ("team_games", jobs.team_games, reports.TEAM_GAMES_SQL),
    ("standings_by_win_pct", jobs.standings_by_win_pct, reports.STANDINGS_BY_WIN_PCT_SQL),
    ("search_games", jobs.search_games, reports.SEARCH_GAMES_SQL),
    ("decode_codes", jobs.decode_codes, reports.DECODE_CODES_SQL),
    ("silver_games", jobs.silver_games, silver.SILVER_GAMES_SQL),
    ("backfill_scores", jobs.backfill_scores, silver.BACKFILL_SCORES_SQL),
    ("coerce_integers", jobs.coerce_integers, cleaning.COERCE_INTEGERS_SQL),
    ("clean_numeric", jobs.clean_numeric, cleaning.CLEAN_NUMERIC_SQL),
    ("player_game_log", jobs.player_game_log, reports.PLAYER_GAME_LOG_SQL),
    ("player_recent_form", jobs.player_recent_form, reports.PLAYER_RECENT_FORM_SQL),
    ("box_score_report", jobs.box_score_report, reports.BOX_SCORE_REPORT_SQL),
    ("scan_game_documents", jobs.scan_game_documents, source_documents.SCAN_GAME_DOCUMENTS_SQL),
    ("scan_with_lineage", jobs.scan_with_lineage, source_documents.SCAN_WITH_LINEAGE_SQL),
    ("flatten_team_stats", jobs.flatten_team_stats, documents.FLATTEN_TEAM_STATS_SQL),
    ("flatten_player_stats", jobs.flatten_player_stats, documents.FLATTEN_PLAYER_STATS_SQL),
]


@pytest.mark.parametrize("sf", ["odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf, name, job, sql):
    feed_dir = data_dir(sf)
    problem = mismatch(job(spark, feed_dir), sql, feed_dir)
    assert problem is None, f"{name} at {sf}: {problem}"


@pytest.mark.parametrize("name,job,sql", CASES[:2], ids=[c[0] for c in CASES[:2]])
def test_flagship_matches_reference_sql_at_larger_scale(spark, name, job, sql):
    feed_dir = data_dir("sf0.01")
    problem = mismatch(job(spark, feed_dir), sql, feed_dir)
    assert problem is None, f"{name}: {problem}"
