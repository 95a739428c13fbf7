"""Small hand-built cases for the cleaning expressions, lookups, aggregates and checks.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hoopflow.functions import (
    action_label,
    country_name,
    duration_minutes,
    game_type_code,
    hash_key,
    height_inches,
    jersey_number,
    whole_number,
)
from hoopflow.plans import cleaning, dimensions, gold, quality, silver
from hoopflow.plans.lookups import contains_lookup, position_lookup, with_position


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def column(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def test_heights(spark):
    df = one_col(spark, ["6-3", "6'3\"", "6' 3\"", "6ft 3in", "6 ft 3 in", "5-11", "84", "6-8 ", "N/A", "", None, "Invalid"])
    assert column(df, height_inches("v")) == [75, 75, 75, 75, 75, 71, 84, 80, None, None, None, None]


def test_jerseys(spark):
    df = one_col(spark, ["23", "00", " 7 ", "#7", "100", "", None, "2.5"])
    assert column(df, jersey_number("v")) == [23, 0, 7, None, None, None, None, None]


def test_playing_minutes(spark):
    df = one_col(spark, ["PT48M", "PT1H36M", "PT2H15M30S", "PT30M45S", "PT32M15.00S", "PT", "pt5M", "", None, "Invalid"])
    assert column(df, duration_minutes("v")) == [48.0, 96.0, 135.5, 30.75, 32.25, 0.0, None, None, None, None]


def test_whole_numbers(spark):
    df = one_col(spark, ["1", " 2 ", "3.0", "3.5", "NaN", "", None, "40000", "x"])
    assert column(df, whole_number("v", "smallint")) == [1, 2, 3, None, None, None, None, None, None]


def test_countries_and_actions(spark):
    df = one_col(spark, [" USA ", "US", "United States of America", "UK", "Great Britain", "usa", "", None, "France"])
    assert column(df, country_name("v")) == [
        "United States", "United States", "United States", "United Kingdom", "United Kingdom",
        "usa", "United States", "United States", "France",
    ]
    acts = one_col(spark, ["Jump Shot", "jump-shot", "1 of 2", "1of3", "Out-Of-Bounds", "8 second violation", None, " DUNK "])
    assert column(acts, action_label("v")) == ["jumpshot", "jump-shot", "1of2", "1of3", "outofbounds", "8secviolation", "", "dunk"]


def test_game_types(spark):
    df = one_col(spark, ["Pre Season", "Preseason", "Regular Season", "IST Championship", "All-Star", "Playoffs", "PlayIn", "Showcase", None])
    assert column(df, game_type_code("v")) == [0, 0, 1, 1, 2, 3, 3, 1, 1]


def test_hash_keys_collide_as_documented(spark):
    df = spark.createDataFrame([("Arena 206", "ST", "City"), ("Arena 853", "ST", "City")], "a string, s string, c string")
    assert column(df, hash_key("a", "s", "c")) == [464530, 464530]
    venues = dimensions.dim_venues(df.toDF("arenaName", "arenaState", "arenaCity"))
    dups = quality.check_primary_key(venues, ["venue_id"]).collect()
    assert [(r.venue_id, r.occurrences) for r in dups] == [(464530, 2)]


GAMES_DDL = (
    "game_id bigint, season smallint, game_datetime_est timestamp_ntz, venue_id int, home_team_id bigint, "
    "away_team_id bigint, home_points smallint, away_points smallint, game_type_id tinyint, status_code tinyint"
)
TEAMS_DDL = "team_id bigint, team_slug string, team_city string, team_name string, team_abbreviation string, tricode string, is_defunct boolean"


def _standings_inputs(spark):
    t0 = dt.datetime(2024, 11, 1)
    games = spark.createDataFrame(
        [(1, 2024, t0, 1, 1, 2, 100, 90, 1, 3), (2, 2024, t0, 1, 1, 2, 80, 80, 1, 3), (3, 2024, t0, 1, 1, 2, 70, None, 1, 3)],
        GAMES_DDL,
    )
    totals = spark.createDataFrame(
        [(1, 1, True, 100), (1, 2, False, 90), (2, 1, True, 80), (2, 2, False, 80), (3, 1, True, 70)],
        "game_id bigint, team_id bigint, is_home boolean, pts smallint",
    )
    teams = spark.createDataFrame([(1, "a", "A", "Aces", "AAA", "AAA", False), (2, "b", "B", "Bees", "BBB", "BBB", False)], TEAMS_DDL)
    return games, totals, teams


def test_standings_counts_ties_and_missing_opponents(spark):
    games, totals, teams = _standings_inputs(spark)
    tg = gold.gold_team_games(games, totals, teams)
    rows = {r.team_id: r for r in gold.team_standings(tg, teams).collect()}
    assert (rows[1].games_played, rows[1].wins, rows[1].losses) == (3, 1, 0)
    assert (rows[1].avg_points_for, rows[1].avg_points_against) == (83.33, 85.0)
    assert (rows[2].games_played, rows[2].wins, rows[2].losses) == (2, 0, 1)
    assert (rows[2].avg_points_for, rows[2].avg_points_against) == (85.0, 90.0)


def test_standings_do_not_depend_on_partitioning(spark):
    games, totals, teams = _standings_inputs(spark)
    a = sorted(gold.team_standings(gold.gold_team_games(games, totals, teams), teams).collect())
    b = sorted(gold.team_standings(gold.gold_team_games(games.repartition(3), totals.repartition(5), teams), teams).collect())
    assert a == b


def test_season_averages_use_ratio_of_totals_half_even(spark):
    lines = spark.createDataFrame(
        [(1, 7, 2024, True, 30.0, 2, 1, 1), (2, 7, 2024, True, 20.0, 0, 0, 7), (3, 7, 2024, False, None, 0, 0, 0)],
        "game_id bigint, player_id bigint, season smallint, played_flag boolean, minutes double, pts smallint, fgm smallint, fga smallint",
    )
    for c in ("reb", "ast", "stl", "blk", "tov", "fg3m", "fg3a", "ftm", "fta"):
        lines = lines.withColumn(c, F.lit(0).cast("smallint"))
    r = gold.player_season_averages(lines).first()
    assert (r.gp, r.fgm_total, r.fga_total, r.fg_pct, r.mpg, r.ppg) == (2, 1, 8, 0.12, 25.0, 1.0)
    assert (r.three_pct, r.ft_pct) == (0.0, 0.0)


def test_backfill_keeps_real_zero(spark):
    games = spark.createDataFrame([(1, None, 0)], "game_id bigint, home_points smallint, away_points smallint")
    totals = spark.createDataFrame([(1, 10, True, 101), (1, 20, False, 99)], "game_id bigint, team_id bigint, is_home boolean, pts smallint")
    r = silver.backfill_scores(games, totals).first()
    assert (r.home_points, r.away_points, r.filled) == (101, 0, True)


def test_contains_lookup_takes_lowest_id(spark):
    dim = spark.createDataFrame([(1, "Arkansas"), (2, "Kansas"), (3, "None")], "affiliation_id smallint, affiliation_type string")
    raw = one_col(spark, ["Kansas", "kansas", "", None, "Texas"], "lastAffiliation string")
    got = dict(contains_lookup(raw, "lastAffiliation", dim, "affiliation_type", "affiliation_id").collect())
    assert got == {"Kansas": 1, "kansas": 1, "": 1, None: 1, "Texas": 1}
    dim2 = spark.createDataFrame([(5, "Arkansas"), (2, "Kansas")], "affiliation_id smallint, affiliation_type string")
    got2 = dict(contains_lookup(raw, "lastAffiliation", dim2, "affiliation_type", "affiliation_id").collect())
    assert got2["Kansas"] == 2 and got2["Texas"] == 1


def test_position_lookup_tiers(spark):
    positions = spark.createDataFrame(
        [(1, "C"), (2, "PF"), (3, "G"), (4, "F"), (5, "G-F")], "position_id tinyint, position_code string"
    )
    raw = one_col(spark, ["PF", "PG", "SG-SF", "g", "Guard", "", None], "position string")
    got = dict(position_lookup(raw, "position", positions).collect())
    assert got == {"PF": 2, "PG": 3, "SG-SF": 5, "g": 3, "Guard": 1, "": 1, None: 1}


def test_lookups_keep_row_counts(spark):
    positions = spark.createDataFrame([(1, "C"), (2, "G")], "position_id tinyint, position_code string")
    facts = one_col(spark, ["C", "C", None, None, "X"], "position string")
    out = with_position(facts, "position", positions)
    assert out.count() == 5


def test_player_lines_from_odd_documents(spark):
    stats = "struct<minutes:string,points:int>"
    player = f"struct<personId:bigint,position:string,starter:string,played:string,statistics:{stats}>"
    ddl = f"gameId string, homeTeam_teamId bigint, homeTeam_players array<{player}>, awayTeam_teamId bigint, awayTeam_players array<{player}>"
    docs = spark.createDataFrame(
        [
            ("0020000000001", 1, None, 2, []),
            ("0020000000002", 1, [(9, " ", "0", None, ("", 0))], 2, None),
        ],
        ddl,
    )
    positions = spark.createDataFrame([(1, "C"), (2, "G")], "position_id tinyint, position_code string")
    players = spark.createDataFrame([(9, 2)], "player_id bigint, position_id tinyint")
    rows = silver.silver_player_boxscore(docs, positions, players).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.played_flag, r.starter_flag, r.dnp_reason_code, r.position_id, r.minutes, r.pts, r.fgm) == (False, False, 1, 2, None, 0, 0)


def test_key_checks(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e")], "id int, name string")
    dups = {(r.id, r.occurrences) for r in quality.check_primary_key(t, ["id"]).collect()}
    assert dups == {(None, 2), (2, 2)}
    child = spark.createDataFrame([(1, 10), (2, 20), (3, 99), (4, None)], "id int, parent_id int")
    parent = spark.createDataFrame([(10, "x"), (20, "y"), (30, "z")], "id int, name string")
    assert [tuple(r) for r in quality.check_foreign_key(child, "parent_id", parent, "id").collect()] == [(99, 1)]
    empty = parent.limit(0)
    assert quality.check_foreign_key(child, "parent_id", empty, "id").count() == 0


def test_snake_case_names():
    assert cleaning.snake_case("playerId") == "player_id"
    assert cleaning.snake_case("TEAM_ID") == "t_e_a_m__i_d"
    assert cleaning.snake_case("last Affiliation") == "last__affiliation"


def test_team_dimension_prefers_home_then_away_then_roster(spark):
    sched = spark.createDataFrame(
        [(5, None, "Home Name", "HOM", 6, "Away6", "A6"), (6, "late", "x", "y", 5, "Away5", "A5")],
        "homeTeam_teamId bigint, homeTeam_teamSlug string, homeTeam_teamName string, homeTeam_teamTricode string, "
        "awayTeam_teamId bigint, awayTeam_teamName string, awayTeam_teamTricode string",
    ).withColumn("_file_order", F.struct(F.lit("f").alias("file"), F.monotonically_increasing_id().alias("row")))
    rosters = spark.createDataFrame([(5, "roster-slug", True)], "TEAM_ID bigint, TEAM_SLUG string, IS_DEFUNCT boolean").withColumn(
        "_file_order", F.struct(F.lit("f").alias("file"), F.lit(0).cast("bigint").alias("row"))
    )
    teams = {r.team_id: r for r in dimensions.dim_teams(spark, sched, rosters).collect()}
    assert teams[5].team_name == "Home Name" and teams[5].team_slug == "roster-slug" and teams[5].is_defunct
    assert teams[6].team_name == "x" and teams[6].team_city == ""
    assert teams[0].team_name == "Free Agents"


def test_aliased_column_is_found_under_its_old_name(spark):
    from hoopflow.plans.cleaning import standardize_columns

    rosters = spark.createDataFrame([(1, "G")], "playerId int, POSITION string")
    row = standardize_columns(rosters, {"position": ["position", "POSITION", "pos"]}).first()
    assert row.player_id == 1 and row.position == "G"


def test_events_with_unknown_players_are_reported(spark):
    players = spark.createDataFrame([(1,)], "player_id bigint")
    ids = "player1_id bigint, player2_id bigint, player3_id bigint"
    events = spark.createDataFrame([(1, 7, None), (8, 1, 9), (8, None, 1)], ids)
    found = quality.audit_references({"pbp": events, "players": players}).collect()
    assert {(r.child_column, r.value, r.occurrences) for r in found} == {
        ("player1_id", "8", 2), ("player2_id", "7", 1), ("player3_id", "9", 1),
    }
