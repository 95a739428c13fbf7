"""Typed silver tables built from the raw feeds.

Each builder takes raw feed DataFrames (and the dimensions it encodes
against) and returns one lazy typed DataFrame. Repeated listings keep the
last one in file order through a map-side combined `max_by` aggregation;
nested box-score documents are unpivoted with `inline`/`explode` inside one
scan; labels are encoded by joins that Spark leaves out where the id is unused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopflow.functions import (
    age_on,
    action_label,
    duration_minutes,
    game_type_code,
    height_inches,
    jersey_number,
    leading_date,
    local_datetime,
    strip_ws,
    whole_number,
)
from hoopflow.operators.ordering import FILE_ORDER, latest_by_key, latest_in_group, latest_where_few_repeat
from hoopflow.plans.lookups import with_contained, with_equal_or_contained, with_position
from hoopflow.sources.feeds import col_or, first_present, has

# Team statistic columns of the silver team totals and their raw field names.
TEAM_STATS = [
    ("pts", "points"),
    ("fgm", "fieldGoalsMade"),
    ("fga", "fieldGoalsAttempted"),
    ("fg3m", "threePointersMade"),
    ("fg3a", "threePointersAttempted"),
    ("ftm", "freeThrowsMade"),
    ("fta", "freeThrowsAttempted"),
    ("oreb", "reboundsOffensive"),
    ("dreb", "reboundsDefensive"),
    ("reb", "reboundsTotal"),
    ("ast", "assists"),
    ("stl", "steals"),
    ("blk", "blocks"),
    ("tov", "turnovers"),
    ("pf", "foulsPersonal"),
    ("pitp", "pointsInThePaint"),
    ("second_chance_pts", "pointsSecondChance"),
    ("fastbreak_pts", "pointsFastBreak"),
    ("pts_off_to", "pointsFromTurnovers"),
]

# Player statistic columns of the silver box score and their raw field names.
PLAYER_STATS = TEAM_STATS[:15] + [("plusminus", "plusMinusPoints")]

SIDES = (("home", True), ("away", False))

DEFAULT_SEASON = 2024


# --- games -----------------------------------------------------------------


def tip_off(schedule: DataFrame) -> Column:
    """Tip-off time from the first time column the schedule has (chosen per table).

    gameDateTimeEst as local time; else gameTimeUTC minus a fixed 5 hours;
    else gameTimeEST; else gameDate as yyyyMMdd.
    """
    if has(schedule, "gameDateTimeEst"):
        return local_datetime("gameDateTimeEst")
    if has(schedule, "gameTimeUTC"):
        return local_datetime("gameTimeUTC") - F.expr("INTERVAL 5 HOURS")
    if has(schedule, "gameTimeEST"):
        return local_datetime("gameTimeEST")
    if has(schedule, "gameDate"):
        return F.try_to_timestamp(F.col("gameDate").cast("string"), F.lit("yyyyMMdd")).cast("timestamp_ntz")
    return F.lit(None).cast("timestamp_ntz")


def valid_games(schedule: DataFrame) -> DataFrame:
    """Schedule rows with a usable game id, one per game: the last listing in file order.

    `schedule` must carry `_file_order`.
    """
    keyed = schedule.withColumn("game_id", whole_number("gameId", "bigint"))
    keyed = keyed.where(F.col("game_id").isNotNull() & (F.col("game_id") != 0))
    return latest_by_key(keyed, ["game_id"])


def single_documents(box_scores: DataFrame) -> DataFrame:
    """Box-score documents of games that arrive as exactly one document, with `game_id`."""
    keyed = box_scores.withColumn("game_id", whole_number("gameId", "bigint")).where(F.col("game_id") > 0)
    # Found from the id column alone, so the nested documents stay where they are read.
    repeated = keyed.groupBy(F.col("game_id").alias("_repeated")).count().where("count > 1").select("_repeated")
    return keyed.join(repeated, F.col("game_id") == F.col("_repeated"), "left_anti")


def silver_team_totals(box_scores: DataFrame) -> DataFrame:
    """One row per game document side: minutes and 19 team statistics."""
    docs = single_documents(box_scores)

    def side(prefix: str, is_home: bool) -> Column:
        p = f"{prefix}Team_"
        minutes_col = f"{p}statistics_minutes"
        minutes = duration_minutes(minutes_col) if has(docs, minutes_col) else F.lit(240.0)
        fields = [
            col_or(docs, f"{p}teamId", "bigint").cast("bigint").alias("team_id"),
            F.lit(is_home).alias("is_home"),
            minutes.cast("double").alias("minutes_total"),
        ]
        fields += [col_or(docs, f"{p}statistics_{raw}", "int", 0).try_cast("smallint").alias(name) for name, raw in TEAM_STATS]
        return F.struct(*fields)

    rows = docs.select("game_id", F.inline(F.array(*[side(s, h) for s, h in SIDES])))
    return rows.where(F.col("team_id").isNotNull())


def team_points_by_side(team_totals: DataFrame) -> DataFrame:
    """Per game: home and away points from the team totals."""
    return team_totals.groupBy("game_id").agg(
        F.max(F.when(F.col("is_home"), F.col("pts"))).alias("_box_home"),
        F.max(F.when(~F.col("is_home"), F.col("pts"))).alias("_box_away"),
    )


def backfill_scores(games: DataFrame, team_totals: DataFrame) -> DataFrame:
    """Fill null scores of `games` (game_id, home_points, away_points) from box-score points.

    Each side separately; a real 0 is kept. Adds `filled`.
    """
    box = team_points_by_side(team_totals)
    j = games.join(box, "game_id", "left")
    filled = (F.col("home_points").isNull() & F.col("_box_home").isNotNull()) | (
        F.col("away_points").isNull() & F.col("_box_away").isNotNull()
    )
    return (
        j.withColumn("filled", filled)
        .withColumn("home_points", F.coalesce("home_points", "_box_home").cast("smallint"))
        .withColumn("away_points", F.coalesce("away_points", "_box_away").cast("smallint"))
        .drop("_box_home", "_box_away")
    )


def silver_games(
    schedule: DataFrame, box_scores: DataFrame, venues: DataFrame, team_totals: DataFrame | None = None
) -> DataFrame:
    """Typed game table: one row per valid game with tip-off, venue, type, status and scores.

    `team_totals` (the silver team totals of `box_scores`) is built here when
    not given; passing the one already built keeps a single plan for both.
    """
    g = valid_games(schedule)
    venue_by_name = venues.groupBy(F.col("venue_name").alias("_arena")).agg(F.min("venue_id").alias("venue_id"))
    season = col_or(g, "season", "int", DEFAULT_SEASON)
    status = col_or(g, "gameStatus", "int", 1)
    season_type = col_or(g, "seasonType", "string", "Regular Season")
    base = g.select(
        "game_id",
        season.cast("smallint").alias("season"),
        tip_off(g).alias("game_datetime_est"),
        col_or(g, "arenaName", "string").alias("_arena"),
        F.col("homeTeam_teamId").cast("bigint").alias("home_team_id"),
        F.col("awayTeam_teamId").cast("bigint").alias("away_team_id"),
        col_or(g, "homeTeam_score", "int").try_cast("smallint").alias("home_points"),
        col_or(g, "awayTeam_score", "int").try_cast("smallint").alias("away_points"),
        game_type_code(season_type).alias("game_type_id"),
        status.cast("tinyint").alias("status_code"),
    )
    with_venue = base.join(venue_by_name, "_arena", "left")
    totals = team_totals if team_totals is not None else silver_team_totals(box_scores)
    scored = backfill_scores(with_venue, totals)
    return scored.select(
        "game_id",
        "season",
        "game_datetime_est",
        "venue_id",
        "home_team_id",
        "away_team_id",
        "home_points",
        "away_points",
        "game_type_id",
        "status_code",
    )


# --- players ---------------------------------------------------------------


def silver_players(
    rosters: DataFrame,
    positions: DataFrame,
    countries: DataFrame,
    affiliations: DataFrame,
    draft_picks: DataFrame,
    season: int = DEFAULT_SEASON,
) -> DataFrame:
    """Typed player table, one row per player (last roster listing in file order).

    `rosters` must carry `_file_order`.
    """
    latest = latest_by_key(rosters, ["playerId"])
    p = latest.select(
        F.col("playerId").cast("bigint").alias("player_id"),
        first_present(latest, ["teamId", "TEAM_ID"], "bigint").cast("bigint").alias("team_id"),
        col_or(latest, "firstName", "string").alias("first_name"),
        col_or(latest, "lastName", "string").alias("last_name"),
        col_or(latest, "playerSlug", "string").alias("player_slug"),
        F.coalesce(col_or(latest, "rosterStatus", "int") == 1, F.lit(False)).alias("is_active"),
        jersey_number(col_or(latest, "jerseyNum", "string")).alias("jersey_num"),
        height_inches(col_or(latest, "height", "string")).alias("height_inches"),
        whole_number(col_or(latest, "weight", "string"), "smallint").alias("_weight"),
        local_datetime(col_or(latest, "birthdate", "string")).alias("birthdate"),
        age_on(leading_date(col_or(latest, "birthdate", "string")), season).try_cast("tinyint").alias("age"),
        col_or(latest, "seasonExperience", "int").alias("_exp"),
        col_or(latest, "fromYear", "int").try_cast("smallint").alias("career_start_season"),
        col_or(latest, "toYear", "int").try_cast("smallint").alias("career_last_season"),
        col_or(latest, "isTwoWay", "boolean").cast("boolean").alias("is_two_way"),
        col_or(latest, "isTenDay", "boolean").cast("boolean").alias("is_ten_day"),
        col_or(latest, "position", "string").alias("_position"),
        col_or(latest, "country", "string").alias("_country"),
        col_or(latest, "lastAffiliation", "string").alias("_affiliation"),
    )
    p = p.withColumn("weight", F.when(F.col("_weight") > 0, F.col("_weight")))
    p = p.withColumn("seasons_experience", F.when(F.col("_exp") < 0, F.lit(0)).otherwise(F.col("_exp")).try_cast("tinyint"))
    p = with_position(p, "_position", positions)
    p = with_contained(p, "_country", countries, "country_name", "country_id", "country_id")
    p = with_equal_or_contained(p, "_affiliation", affiliations, "affiliation_type", "affiliation_id", "affiliation_id")
    p = p.join(draft_picks.select("player_id", "draftpick_id"), "player_id", "left")
    return p.select(
        "player_id",
        "team_id",
        "first_name",
        "last_name",
        "player_slug",
        "is_active",
        "jersey_num",
        "position_id",
        "height_inches",
        "weight",
        "birthdate",
        "age",
        "seasons_experience",
        "country_id",
        "affiliation_id",
        "career_start_season",
        "career_last_season",
        "draftpick_id",
        F.col("draftpick_id").isNotNull().alias("is_draft_pick"),
        "is_two_way",
        "is_ten_day",
        F.lit(season).cast("smallint").alias("season"),
    )


# --- player box scores -----------------------------------------------------


def _player_lines(box_scores: DataFrame) -> DataFrame:
    """(game_id, team_id, p) per listed player of single-document games, sides with a team id."""
    docs = single_documents(box_scores)

    def side(prefix: str, is_home: bool) -> Column:
        p = f"{prefix}Team_"
        return F.struct(
            col_or(docs, f"{p}teamId", "bigint").cast("bigint").alias("team_id"),
            F.lit(is_home).alias("is_home"),
            F.col(f"{p}players").alias("players"),
        )

    sides = docs.select("game_id", F.inline(F.array(*[side(s, h) for s, h in SIDES])))
    return sides.where(F.col("team_id").isNotNull()).select("game_id", "team_id", "is_home", F.explode("players").alias("p"))


def _stat_field_names(lines: DataFrame) -> set[str]:
    p_type = lines.schema["p"].dataType
    names = set(p_type.fieldNames())
    if "statistics" in names:
        return set(p_type["statistics"].dataType.fieldNames())
    return set()


def roster_positions(rosters: DataFrame, positions: DataFrame) -> DataFrame:
    """(player_id, position_id) from each player's last roster listing, as in `silver_players`."""
    latest = rosters.groupBy(F.col("playerId").cast("bigint").alias("player_id")).agg(
        F.max_by(col_or(rosters, "position", "string"), FILE_ORDER).alias("_position")
    )
    return with_position(latest, "_position", positions).select("player_id", "position_id")


def backfill_positions(lines: DataFrame, positions: DataFrame, players: DataFrame) -> DataFrame:
    """Add `position_id` to lines carrying raw `_position` and `player_id`.

    A non-blank raw position goes through the position lookup; otherwise the
    player's roster position id; otherwise 1. `players` needs only these two columns.
    """
    own = F.when(strip_ws("_position") != "", F.col("_position"))
    lines = with_position(lines.withColumn("_own_position", own), "_own_position", positions, "_own_id")
    roster = players.select("player_id", F.col("position_id").alias("_roster_id"))
    lines = lines.join(roster, "player_id", "left")
    pos = F.when(F.col("_own_position").isNotNull(), F.col("_own_id")).otherwise(F.coalesce("_roster_id", F.lit(1)))
    return lines.withColumn("position_id", pos.cast("tinyint")).drop("_own_position", "_own_id", "_roster_id")


def silver_player_boxscore(box_scores: DataFrame, positions: DataFrame, players: DataFrame) -> DataFrame:
    """One typed row per listed player and game from both sides of each document."""
    lines = _player_lines(box_scores)
    stats = _stat_field_names(lines)
    played = F.col("p.played") == "1"

    def stat(raw: str) -> Column:
        return F.col(f"p.statistics.{raw}") if raw in stats else F.lit(0)

    base = lines.select(
        "game_id",
        F.col("p.personId").cast("bigint").alias("player_id"),
        "team_id",
        F.coalesce(F.col("p.starter") == "1", F.lit(False)).alias("starter_flag"),
        F.coalesce(played, F.lit(False)).alias("played_flag"),
        F.when(F.coalesce(played, F.lit(False)), F.lit(0)).otherwise(F.lit(1)).cast("tinyint").alias("dnp_reason_code"),
        F.col("p.position").alias("_position"),
        (duration_minutes(stat("minutes")) if "minutes" in stats else F.lit(None)).cast("double").alias("minutes"),
        *[stat(raw).try_cast("smallint").alias(name) for name, raw in PLAYER_STATS],
    )
    with_pos = backfill_positions(base, positions, players)
    return with_pos.select(
        "game_id",
        "player_id",
        "team_id",
        "starter_flag",
        "played_flag",
        "dnp_reason_code",
        "position_id",
        "minutes",
        *[name for name, _ in PLAYER_STATS],
    )


# --- play by play ----------------------------------------------------------


# The usual form of a wall-clock time, which a plain cast reads much faster than a parser with a format.
PLAIN_DATETIME = r"^[1-9]\d{3}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?\z"


def event_datetime(c) -> Column:
    """UTC wall-clock text with optional milliseconds and trailing Z, without a zone."""
    c = F.col(c) if isinstance(c, str) else c
    bare = F.when(c.endswith("Z"), F.left(c, F.length(c) - 1)).otherwise(c)
    t = F.regexp_replace(strip_ws(c), "Z$", "")
    return F.when(bare.rlike(PLAIN_DATETIME), bare.try_cast("timestamp_ntz")).otherwise(
        F.coalesce(
            F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSS")),
            F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
            F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss.SSS")),
            F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")),
        ).cast("timestamp_ntz")
    )


def valid_events(play_events: DataFrame) -> DataFrame:
    """Events with a usable (game_id, event_num), repeats kept; adds both keys."""
    keyed = play_events.withColumn("game_id", whole_number("gameId", "bigint")).withColumn(
        "event_num", whole_number("actionNumber", "int")
    )
    # A null counts as 0, so each key is worked out once for the test.
    return keyed.where((F.coalesce("game_id", F.lit(0)) != 0) & (F.coalesce("event_num", F.lit(0)) != 0))


def encode_events(events: DataFrame, event_types: DataFrame, event_actions: DataFrame) -> DataFrame:
    """Typed silver event rows from raw events that already carry game_id and event_num.

    The two dictionaries are broadcast: their ids are one byte wide, so each
    holds at most a few hundred labels whatever the size of the feed.
    """
    types = F.broadcast(event_types.select(F.col("event_msg_type").alias("_type"), "event_msg_type_id"))
    actions = F.broadcast(event_actions.select(F.col("event_action_type").alias("_action"), "event_action_type_id"))
    e = events.withColumn("_type", F.col("actionType")).withColumn("_action", action_label("subType"))
    e = e.join(types, "_type", "left").join(actions, "_action", "left")
    e = e.withColumns({f"_{side}": whole_number(col_or(e, f"score{side}", "string"), "int") for side in ("Home", "Away")})
    home, away = F.col("_Home"), F.col("_Away")
    description = col_or(e, "description", "string")
    action_type = F.col("actionType")
    return e.select(
        "game_id",
        "event_num",
        col_or(e, "period", "int").try_cast("tinyint").alias("period"),
        col_or(e, "clock", "string").alias("pc_time"),
        event_datetime(col_or(e, "timeActual", "string")).alias("wc_time"),
        F.coalesce("event_msg_type_id", F.lit(0)).cast("tinyint").alias("event_msg_type"),
        F.coalesce("event_action_type_id", F.lit(0)).cast("tinyint").alias("event_action_type"),
        col_or(e, "teamId", "bigint").cast("bigint").alias("team_id"),
        col_or(e, "personId", "bigint").cast("bigint").alias("player1_id"),
        col_or(e, "assistPersonId", "bigint").cast("bigint").alias("player2_id"),
        col_or(e, "jumpBallWonPersonId", "bigint").cast("bigint").alias("player3_id"),
        description.alias("home_description"),
        description.alias("visitor_description"),
        description.alias("neutral_description"),
        home.try_cast("smallint").alias("home_score"),
        away.try_cast("smallint").alias("away_score"),
        (home - away).try_cast("smallint").alias("score_margin"),
        col_or(e, "pointsTotal", "int").try_cast("tinyint").alias("shot_value"),
        col_or(e, "shotResult", "string").alias("shot_result"),
        col_or(e, "side", "string").alias("shot_side"),
        col_or(e, "shotDistance", "double").cast("double").alias("shot_distance"),
        col_or(e, "x", "double").cast("double").alias("shot_x"),
        col_or(e, "y", "double").cast("double").alias("shot_y"),
        col_or(e, "foulPersonalTotal", "int").try_cast("tinyint").alias("foul_type_code"),
        col_or(e, "turnoverTotal", "int").try_cast("tinyint").alias("turnover_type_code"),
        F.coalesce(action_type == "substitution", F.lit(False)).alias("is_substitution"),
        F.coalesce(action_type == "timeout", F.lit(False)).alias("is_timeout"),
    )


def silver_play_by_play(
    play_events: DataFrame, event_types: DataFrame, event_actions: DataFrame, few_columns: bool = False
) -> DataFrame:
    """One typed row per (game_id, event_num): the last listing in file order.

    `play_events` must carry `_file_order`. `few_columns` suits jobs that use only some of the columns and follow
    the events of a game: all rows then meet by game in one exchange, sorted by event, and stay there for the steps
    that the caller adds within games. The rows are the same.
    """
    events, keys = valid_events(play_events), ["game_id", "event_num"]
    latest = latest_in_group(events, *keys) if few_columns else latest_where_few_repeat(events, keys)
    return encode_events(latest, event_types, event_actions)


# The home and away team rows of single-document games, stated over the raw
# documents (DuckDB SQL) to cross-check `silver_team_totals`.
SILVER_TEAM_TOTALS_SQL = """
WITH docs AS (SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id FROM box_scores),
one AS (SELECT * FROM docs WHERE game_id > 0
        AND game_id IN (SELECT game_id FROM docs WHERE game_id > 0 GROUP BY game_id HAVING count(*) = 1))
SELECT game_id, homeTeam_teamId AS team_id, true AS is_home, homeTeam_statistics_points::SMALLINT AS pts,
       homeTeam_statistics_reboundsTotal::SMALLINT AS reb, homeTeam_statistics_assists::SMALLINT AS ast,
       homeTeam_statistics_pointsFromTurnovers::SMALLINT AS pts_off_to
FROM one WHERE homeTeam_teamId IS NOT NULL
UNION ALL
SELECT game_id, awayTeam_teamId, false, awayTeam_statistics_points::SMALLINT, awayTeam_statistics_reboundsTotal::SMALLINT,
       awayTeam_statistics_assists::SMALLINT, awayTeam_statistics_pointsFromTurnovers::SMALLINT
FROM one WHERE awayTeam_teamId IS NOT NULL
"""

# The typed game table stated over the raw feeds (DuckDB SQL), for
# `silver_games`: last listing per game in file order, venue by the lowest
# arena hash of the same name, scores filled side by side from
# single-document box-score points.
_GAMES_SQL = """
WITH sched AS (
  SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id, row_number() OVER () AS rn FROM schedule
), last AS (
  SELECT * FROM sched WHERE game_id IS NOT NULL AND game_id <> 0
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY rn DESC) = 1
), venues AS (
  SELECT arenaName AS arena,
         min(CAST(('0x' || substr(md5(arenaName || '_' || arenaState || '_' || arenaCity), 1, 8))::UBIGINT % 1000000 AS INTEGER))
           AS venue_id
  FROM schedule WHERE arenaName IS NOT NULL AND arenaState IS NOT NULL AND arenaCity IS NOT NULL GROUP BY arenaName
), docs AS (
  SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id FROM box_scores
), one AS (
  SELECT * FROM docs WHERE game_id > 0
    AND game_id IN (SELECT game_id FROM docs WHERE game_id > 0 GROUP BY game_id HAVING count(*) = 1)
), box AS (
  SELECT game_id,
         max(CASE WHEN homeTeam_teamId IS NOT NULL THEN homeTeam_statistics_points END)::SMALLINT AS bh,
         max(CASE WHEN awayTeam_teamId IS NOT NULL THEN awayTeam_statistics_points END)::SMALLINT AS ba
  FROM one GROUP BY game_id
), games AS (
  SELECT l.game_id, l.season::SMALLINT AS season,
         TRY_CAST(regexp_replace(trim(l.gameDateTimeEst), 'Z$', '') AS TIMESTAMP) AS game_datetime_est,
         v.venue_id, l.homeTeam_teamId AS home_team_id, l.awayTeam_teamId AS away_team_id,
         TRY_CAST(l.homeTeam_score AS SMALLINT) AS hs, TRY_CAST(l.awayTeam_score AS SMALLINT) AS aws, b.bh, b.ba,
         CAST(CASE l.seasonType WHEN 'Pre Season' THEN 0 WHEN 'Preseason' THEN 0 WHEN 'Regular Season' THEN 1
              WHEN 'All-Star' THEN 2 WHEN 'Playoffs' THEN 3 WHEN 'PlayIn' THEN 3 ELSE 1 END AS TINYINT) AS game_type_id,
         l.gameStatus::TINYINT AS status_code
  FROM last l LEFT JOIN venues v ON v.arena = l.arenaName LEFT JOIN box b ON b.game_id = l.game_id
)
"""

SILVER_GAMES_SQL = _GAMES_SQL + """
SELECT game_id, season, game_datetime_est, venue_id, home_team_id, away_team_id,
       coalesce(hs, bh) AS home_points, coalesce(aws, ba) AS away_points, game_type_id, status_code
FROM games
"""

# Schedule scores filled from box-score points side by side, for `backfill_scores`.
BACKFILL_SCORES_SQL = _GAMES_SQL + """
SELECT game_id, coalesce(hs, bh) AS home_points, coalesce(aws, ba) AS away_points,
       (hs IS NULL AND bh IS NOT NULL) OR (aws IS NULL AND ba IS NOT NULL) AS filled
FROM games
"""
