"""Declared column types of the silver tables, and conforming a table to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SILVER_DDL = {
    "players": (
        "player_id bigint, team_id bigint, first_name string, last_name string, player_slug string, is_active boolean, "
        "jersey_num tinyint, position_id tinyint, height_inches smallint, weight smallint, birthdate timestamp_ntz, "
        "age tinyint, seasons_experience tinyint, country_id smallint, affiliation_id smallint, "
        "career_start_season smallint, career_last_season smallint, draftpick_id int, is_draft_pick boolean, "
        "is_two_way boolean, is_ten_day boolean, season smallint"
    ),
    "games": (
        "game_id bigint, season smallint, game_datetime_est timestamp_ntz, venue_id int, home_team_id bigint, "
        "away_team_id bigint, home_points smallint, away_points smallint, game_type_id tinyint, status_code tinyint"
    ),
    "gameteamtotals": (
        "game_id bigint, team_id bigint, is_home boolean, minutes_total double, pts smallint, fgm smallint, fga smallint, "
        "fg3m smallint, fg3a smallint, ftm smallint, fta smallint, oreb smallint, dreb smallint, reb smallint, ast smallint, "
        "stl smallint, blk smallint, tov smallint, pf smallint, pitp smallint, second_chance_pts smallint, "
        "fastbreak_pts smallint, pts_off_to smallint"
    ),
    "playerboxscore": (
        "game_id bigint, player_id bigint, team_id bigint, starter_flag boolean, played_flag boolean, dnp_reason_code tinyint, "
        "position_id tinyint, minutes double, pts smallint, fgm smallint, fga smallint, fg3m smallint, fg3a smallint, "
        "ftm smallint, fta smallint, oreb smallint, dreb smallint, reb smallint, ast smallint, stl smallint, blk smallint, "
        "tov smallint, pf smallint, plusminus smallint"
    ),
    "pbp": (
        "game_id bigint, event_num int, period tinyint, pc_time string, wc_time timestamp_ntz, event_msg_type tinyint, "
        "event_action_type tinyint, team_id bigint, player1_id bigint, player2_id bigint, player3_id bigint, "
        "home_description string, visitor_description string, neutral_description string, home_score smallint, "
        "away_score smallint, score_margin smallint, shot_value tinyint, shot_result string, shot_side string, "
        "shot_distance double, shot_x double, shot_y double, foul_type_code tinyint, turnover_type_code tinyint, "
        "is_substitution boolean, is_timeout boolean"
    ),
    "venues": "venue_id int, venue_name string, venue_state string, venue_city string",
    "teams": (
        "team_id bigint, team_slug string, team_city string, team_name string, team_abbreviation string, "
        "tricode string, is_defunct boolean"
    ),
    "draftpicks": "draftpick_id int, player_id bigint, draft_year smallint, draft_round tinyint, draft_number smallint",
}


def silver_schema(table: str) -> StructType:
    """The declared schema of a silver table."""
    return StructType.fromDDL(SILVER_DDL[table])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Exactly the declared columns in declared order and types.

    A present column is cast (a value that cannot be cast becomes null); an
    absent one is all null of its type.
    """
    # Columns are matched by exact name; positional names keep a column such
    # as TEAM_ID from clashing with team_id under case-insensitive resolution.
    position = {name: i for i, name in enumerate(df.columns)}
    renamed = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    cols = []
    for f in schema.fields:
        if f.name in position:
            cols.append(F.col(f"_c{position[f.name]}").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return renamed.select(*cols)
