"""Column-cleaning jobs over the raw feeds.

Each job takes a raw table and returns it with cleaned or parsed columns,
using built-in expressions only, so the work stays inside whole-stage code
generation and needs no Python on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hoopflow.functions import (
    action_label,
    age_on,
    country_name,
    duration_minutes,
    game_type_code,
    height_inches,
    jersey_number,
    leading_date,
    whole_number,
)
from hoopflow.operators.ordering import FILE_ORDER
from hoopflow.plans.documents import flatten_team_stats
from hoopflow.plans.silver import DEFAULT_SEASON, tip_off
from hoopflow.sources.feeds import first_present


def playing_minutes(flat_players: DataFrame) -> DataFrame:
    """Decimal minutes of each player record's duration text."""
    return flat_players.select("gameId", "personId", F.col("minutes").alias("minutes_text"), duration_minutes("minutes").alias("minutes"))


def roster_heights(rosters: DataFrame) -> DataFrame:
    return rosters.select("playerId", "height", height_inches("height").alias("height_inches"))


def roster_jerseys(rosters: DataFrame) -> DataFrame:
    return rosters.select("playerId", "jerseyNum", jersey_number("jerseyNum").alias("jersey_num"))


def score_columns(play_events: DataFrame) -> DataFrame:
    """Running scores as integers, the home-minus-away margin and the 'H-A' text."""
    h = whole_number("scoreHome", "int")
    a = whole_number("scoreAway", "int")
    both = h.isNotNull() & a.isNotNull()
    return play_events.select(
        "gameId",
        "actionNumber",
        h.alias("home_score"),
        a.alias("away_score"),
        (h - a).alias("score_margin"),
        F.when(both, F.concat(h.cast("string"), F.lit("-"), a.cast("string"))).alias("score_text"),
    )


def normalize_countries(rosters: DataFrame) -> DataFrame:
    return rosters.select("playerId", "country", country_name("country").alias("country_name"))


def normalize_actions(play_events: DataFrame) -> DataFrame:
    return play_events.select("gameId", "actionNumber", "subType", action_label("subType").alias("action"))


def classify_game_types(schedule: DataFrame) -> DataFrame:
    """Each distinct season-type label with its row count and game type code."""
    counts = schedule.groupBy("seasonType").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("seasonType", "rows", game_type_code("seasonType").alias("game_type_id"))


def default_team_names(schedule: DataFrame) -> DataFrame:
    """(tricode, full name) from each tricode's first home listing: city + ' ' + name.

    `schedule` must carry `_file_order`.
    """
    rows = schedule.where(F.col("homeTeam_teamTricode").isNotNull()).select(
        F.col("homeTeam_teamTricode").alias("tricode"),
        F.struct(F.col(FILE_ORDER).alias("o"), F.concat_ws(" ", "homeTeam_teamCity", "homeTeam_teamName").alias("v")).alias("_s"),
    )
    return rows.groupBy("tricode").agg(F.min("_s")["v"].alias("full_name"))


def team_full_names(spark: SparkSession, schedule: DataFrame, names: dict[str, str] | DataFrame | None = None) -> DataFrame:
    """Schedule rows with the home tricode's full name from a map (exact match; unknown gives null)."""
    if names is None:
        names = default_team_names(schedule)
    elif isinstance(names, dict):
        schema = StructType([StructField("tricode", StringType()), StructField("full_name", StringType())])
        names = spark.createDataFrame(list(names.items()), schema)
    m = names.select(F.col("tricode").alias("_tricode"), F.col("full_name").alias("home_full_name"))
    j = schedule.join(m, F.col("homeTeam_teamTricode") == F.col("_tricode"), "left")
    return j.select("gameId", F.col("homeTeam_teamTricode").alias("home_tricode"), "home_full_name")


def game_times(schedule: DataFrame) -> DataFrame:
    return schedule.select("gameId", tip_off(schedule).alias("game_datetime_est"))


def player_ages(rosters: DataFrame, season: int = DEFAULT_SEASON) -> DataFrame:
    age = age_on(leading_date("birthdate"), season).try_cast("tinyint")
    return rosters.select("playerId", "birthdate", age.alias("age"))


def repair_ranges(rosters: DataFrame) -> DataFrame:
    """Negative experience becomes 0; weight at or below 0 becomes null; nulls stay null."""
    exp = F.col("seasonExperience")
    w = whole_number("weight", "int")
    return rosters.select(
        "playerId",
        F.when(exp < 0, F.lit(0)).otherwise(exp).cast("int").alias("seasons_experience"),
        F.when(w > 0, w).alias("weight"),
    )


def coerce_integers(rosters: DataFrame) -> DataFrame:
    """Weight as a 16-bit and jersey as an 8-bit nullable integer."""
    return rosters.select(
        "playerId", whole_number("weight", "smallint").alias("weight_int"), whole_number("jerseyNum", "tinyint").alias("jersey_int")
    )


# Name fragments of statistics whose missing values count as zero.
ZERO_FILLED = ("pts", "reb", "ast", "stl", "blk", "min")


def clean_numeric(table: DataFrame, columns: list[str]) -> DataFrame:
    """Listed columns as doubles (non-numeric and NaN give null); nulls become 0 for zero-filled names."""
    out = table
    for c in columns:
        v = F.col(f"`{c}`").cast("string").try_cast("double")
        v = F.when(~F.isnan(v), v)
        if any(k in c.lower() for k in ZERO_FILLED):
            v = F.coalesce(v, F.lit(0.0))
        out = out.withColumn(c, v)
    return out


def clean_team_stats(box_scores: DataFrame) -> DataFrame:
    """Flattened team statistics with every statistic column cleaned as numbers."""
    flat = flatten_team_stats(box_scores)
    stats = [c for c in flat.columns if c not in ("gameId", "side", "teamId")]
    return clean_numeric(flat, stats)


def first_non_null(rosters: DataFrame) -> DataFrame:
    """Team abbreviation as the first non-null of TEAM_ABBREVIATION, TEAM_TRICODE and 'FA'."""
    return rosters.select("playerId", F.coalesce("TEAM_ABBREVIATION", "TEAM_TRICODE", F.lit("FA")).alias("team_abbreviation"))


def snake_case(name: str) -> str:
    """'_' before each capital that is not first, lower case, spaces to '_'."""
    return re.sub(r"(?<!^)(?=[A-Z])", "_", name).lower().replace(" ", "_")


def standardize_columns(table: DataFrame, aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Snake-case every column name, then add each aliased field from its first present source.

    A field with no present source is null.
    """
    # Sources carry the old names, so they are resolved before anything is renamed.
    aliased = {to: first_present(table, sources, "string") for to, sources in (aliases or {}).items()}
    names = [snake_case(c) for c in table.columns]
    columns = [aliased.get(name, F.col(f"`{c}`")).alias(name) for c, name in zip(table.columns, names)]
    return table.select(*columns, *[column.alias(to) for to, column in aliased.items() if to not in names])


def roster_as_players(rosters: DataFrame) -> DataFrame:
    """Roster columns under the silver player names, roster status kept out."""
    names = {"playerId": "player_id", "teamId": "team_id", "firstName": "first_name", "lastName": "last_name"}
    return rosters.select(*[F.col(c).alias(names.get(c, c)) for c in rosters.columns if c not in ("rosterStatus", FILE_ORDER)])


def drop_invalid_keys(play_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Events with a usable game id and event number, and a one-row count of those dropped.

    A row is invalid when gameId is null, not a whole number or 0, or when
    actionNumber is null or 0. Valid rows are returned unchanged with
    `game_id` added; repeats are kept.
    """
    game_id = whole_number("gameId", "bigint")
    ok = game_id.isNotNull() & (game_id != 0) & F.col("actionNumber").isNotNull() & (F.col("actionNumber") != 0)
    flagged = play_events.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    kept = flagged.where("_ok").drop("_ok").withColumn("game_id", game_id)
    dropped = flagged.agg(F.count_if(~F.col("_ok")).alias("dropped_rows"))
    return kept, dropped


# Cross-checks stated over the raw feeds (DuckDB SQL).
CLASSIFY_GAME_TYPES_SQL = """
SELECT seasonType, count(*) AS rows,
  CAST(CASE seasonType WHEN 'Pre Season' THEN 0 WHEN 'Preseason' THEN 0 WHEN 'Regular Season' THEN 1
       WHEN 'All-Star' THEN 2 WHEN 'Playoffs' THEN 3 WHEN 'PlayIn' THEN 3 ELSE 1 END AS TINYINT) AS game_type_id
FROM schedule GROUP BY seasonType
"""

ROSTER_JERSEYS_SQL = """
SELECT playerId, jerseyNum,
  CAST(CASE WHEN d = floor(d) AND d BETWEEN 0 AND 99 THEN d END AS TINYINT) AS jersey_num
FROM (SELECT playerId, jerseyNum, TRY_CAST(regexp_replace(jerseyNum, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38, 6)) AS d FROM rosters)
"""

NORMALIZE_COUNTRIES_SQL = """
SELECT playerId, country,
  CASE WHEN t IS NULL OR t = '' THEN 'United States'
       WHEN t IN ('USA', 'US', 'United States of America') THEN 'United States'
       WHEN t IN ('UK', 'Great Britain') THEN 'United Kingdom'
       ELSE t END AS country_name
FROM (SELECT playerId, country, regexp_replace(country, '^\\s+|\\s+$', '', 'g') AS t FROM rosters)
"""

PLAYING_MINUTES_SQL = """
WITH recs AS (
  SELECT gameId, unnest(homeTeam_players) AS p FROM box_scores
  UNION ALL SELECT gameId, unnest(awayTeam_players) FROM box_scores
), m AS (SELECT gameId, p.personId AS personId, p.statistics.minutes AS minutes_text FROM recs)
SELECT gameId, personId, minutes_text,
  CASE WHEN starts_with(minutes_text, 'PT') THEN
    coalesce(TRY_CAST(regexp_extract(minutes_text, '^PT(?:(\\d+)H)?(?:(\\d+)M)?(?:(\\d+(?:\\.\\d+)?)S)?', 1) AS DOUBLE), 0) * 60
    + coalesce(TRY_CAST(regexp_extract(minutes_text, '^PT(?:(\\d+)H)?(?:(\\d+)M)?(?:(\\d+(?:\\.\\d+)?)S)?', 2) AS DOUBLE), 0)
    + coalesce(TRY_CAST(regexp_extract(minutes_text, '^PT(?:(\\d+)H)?(?:(\\d+)M)?(?:(\\d+(?:\\.\\d+)?)S)?', 3) AS DOUBLE), 0) / 60
  END AS minutes
FROM m
"""

SCORE_COLUMNS_SQL = """
SELECT gameId, actionNumber, h AS home_score, a AS away_score, h - a AS score_margin,
  CASE WHEN h IS NOT NULL AND a IS NOT NULL THEN h::VARCHAR || '-' || a::VARCHAR END AS score_text
FROM (
  SELECT gameId, actionNumber,
    CAST(CASE WHEN hd = floor(hd) THEN hd END AS INTEGER) AS h, CAST(CASE WHEN ad = floor(ad) THEN ad END AS INTEGER) AS a
  FROM (SELECT gameId, actionNumber,
          TRY_CAST(regexp_replace(scoreHome, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38, 6)) AS hd,
          TRY_CAST(regexp_replace(scoreAway, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38, 6)) AS ad
        FROM play_events)
)
"""

REPAIR_RANGES_SQL = """
SELECT playerId, CASE WHEN seasonExperience < 0 THEN 0 ELSE seasonExperience END AS seasons_experience,
  CASE WHEN w > 0 THEN w END AS weight
FROM (SELECT playerId, seasonExperience,
        CAST(CASE WHEN d = floor(d) AND d BETWEEN -2147483648 AND 2147483647 THEN d END AS INTEGER) AS w
      FROM (SELECT *, TRY_CAST(regexp_replace(weight, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38, 6)) AS d FROM rosters))
"""

FIRST_NON_NULL_SQL = """
SELECT playerId, coalesce(TEAM_ABBREVIATION, TEAM_TRICODE, 'FA') AS team_abbreviation FROM rosters
"""

# Play-by-play rows with a usable game id and event number, for `drop_invalid_keys`.
DROP_INVALID_KEYS_SQL = """
SELECT game_id, actionNumber, gameId, description
FROM (SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id FROM play_events)
WHERE game_id IS NOT NULL AND game_id <> 0 AND actionNumber IS NOT NULL AND actionNumber <> 0
"""

# Height text to inches by the written forms, for `roster_heights`.
ROSTER_HEIGHTS_SQL = """
SELECT playerId, height, TRY_CAST(CASE
    WHEN regexp_full_match(h, '(\\d+)\\s*(-|''|ft)\\s*(\\d+)\\s*("|in)?')
      THEN 12 * TRY_CAST(regexp_extract(h, '^(\\d+)', 1) AS INTEGER)
           + TRY_CAST(regexp_extract(h, '(\\d+)\\s*("|in)?$', 1) AS INTEGER)
    WHEN regexp_full_match(h, '\\d+') THEN TRY_CAST(h AS INTEGER)
  END AS SMALLINT) AS height_inches
FROM (SELECT *, regexp_replace(height, '^\\s+|\\s+$', '', 'g') AS h FROM rosters)
"""

# Tip-off from gameDateTimeEst read as local time, trailing Z ignored, for `game_times`.
GAME_TIMES_SQL = """
SELECT gameId, TRY_CAST(regexp_replace(trim(gameDateTimeEst), 'Z$', '') AS TIMESTAMP) AS game_datetime_est FROM schedule
"""

# Age on 30 June 2024 from the date part of the birth date text, for `player_ages`.
PLAYER_AGES_SQL = """
SELECT playerId, birthdate,
       CASE WHEN a >= 0 THEN a::TINYINT END AS age
FROM (SELECT *, trunc(date_diff('day', TRY_CAST(regexp_extract(trim(birthdate), '^(\\d{4}-\\d{2}-\\d{2})($|[T ])', 1) AS DATE),
                                DATE '2024-06-30') / 365.2422)::INTEGER AS a FROM rosters)
"""

# Roster weight and jersey text as 16- and 8-bit whole numbers, for `coerce_integers`.
COERCE_INTEGERS_SQL = """
WITH t AS (
  SELECT playerId,
         regexp_replace(CAST(weight AS VARCHAR), '^\\s+|\\s+$', '', 'g') AS w,
         regexp_replace(CAST(jerseyNum AS VARCHAR), '^\\s+|\\s+$', '', 'g') AS j
  FROM rosters
), n AS (
  SELECT playerId,
         CASE WHEN regexp_full_match(w, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST(w AS DOUBLE) END AS wd,
         CASE WHEN regexp_full_match(j, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN TRY_CAST(j AS DOUBLE) END AS jd
  FROM t
)
SELECT playerId,
       CASE WHEN wd = floor(wd) THEN TRY_CAST(wd AS SMALLINT) END AS weight_int,
       CASE WHEN jd = floor(jd) THEN TRY_CAST(jd AS TINYINT) END AS jersey_int
FROM n
"""

# Team statistics of every document side as doubles, for `clean_numeric`. A
# null becomes 0 only where the lower-cased column name contains pts, reb,
# ast, stl, blk or min; of these columns only reboundsTotal does.
CLEAN_NUMERIC_SQL = """
WITH sides AS (
  SELECT gameId, 'home' AS side, homeTeam_statistics_points AS points, homeTeam_statistics_reboundsTotal AS reb,
         homeTeam_statistics_assists AS ast, homeTeam_statistics_steals AS stl, homeTeam_statistics_blocks AS blk,
         homeTeam_statistics_turnovers AS tov FROM box_scores
  UNION ALL
  SELECT gameId, 'away', awayTeam_statistics_points, awayTeam_statistics_reboundsTotal, awayTeam_statistics_assists,
         awayTeam_statistics_steals, awayTeam_statistics_blocks, awayTeam_statistics_turnovers FROM box_scores
)
SELECT gameId, side, points::DOUBLE AS points, coalesce(reb::DOUBLE, 0) AS reboundsTotal, ast::DOUBLE AS assists,
       stl::DOUBLE AS steals, blk::DOUBLE AS blocks, tov::DOUBLE AS turnovers
FROM sides
"""
