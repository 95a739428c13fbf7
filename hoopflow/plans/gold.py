"""Gold tables: silver facts joined to their dimensions, and season aggregates.

Fact-to-fact joins are on `game_id`, so the game pairing window reuses the
join's partitioning. Team, position, country and draft dimensions are
joined with plain left joins: adaptive execution broadcasts them when they
are small at run time and falls back to a sort-merge join when they are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopflow.functions import ratio_by_one, round_half_even


def _team_names(teams: DataFrame, prefix: str, id_name: str) -> DataFrame:
    return teams.select(
        F.col("team_id").alias(id_name),
        F.col("team_name").alias(f"{prefix}team_name"),
        F.col("team_abbreviation").alias(f"{prefix}team_abbreviation"),
    )


def gold_team_games(games: DataFrame, team_totals: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per game and team: game details, team totals, names and the opponent.

    The opponent is the other team row of the same game, set only when the
    game has exactly two team rows. The pairing window is partitioned by the
    game (plus season and game type, which the game determines, so filters
    on them still reach the scan) and reuses the join's shuffle.
    """
    j = games.join(team_totals, "game_id", "inner")
    part = Window.partitionBy("game_id", "season", "game_type_id")
    ordered = part.orderBy("team_id", "is_home")
    pair = F.count(F.lit(1)).over(part) == 2

    def other(c: str):
        return F.when(pair, F.coalesce(F.lead(c).over(ordered), F.lag(c).over(ordered)))

    j = j.withColumn("opp_team_id", other("team_id")).withColumn("opp_pts", other("pts"))
    j = j.join(_team_names(teams, "", "team_id"), "team_id", "left")
    opp = teams.select(
        F.col("team_id").alias("opp_team_id"),
        F.col("team_name").alias("opp_team_name"),
        F.col("team_abbreviation").alias("opp_team_abbreviation"),
    )
    j = j.join(opp, "opp_team_id", "left")
    stats = [c for c in team_totals.columns if c not in ("game_id", "team_id", "is_home")]
    return j.select(
        "game_id",
        "team_id",
        "season",
        "game_datetime_est",
        "game_type_id",
        "status_code",
        "venue_id",
        "home_team_id",
        "away_team_id",
        "home_points",
        "away_points",
        "is_home",
        *stats,
        "team_name",
        "team_abbreviation",
        "opp_team_id",
        "opp_team_name",
        "opp_team_abbreviation",
        "opp_pts",
    )


def gold_game_summary(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Every game with home and away team details, differential and total points."""
    home = teams.select(
        F.col("team_id").alias("home_team_id"),
        F.col("team_name").alias("home_team_name"),
        F.col("team_abbreviation").alias("home_team_abbreviation"),
        F.col("team_city").alias("home_team_city"),
    )
    away = teams.select(
        F.col("team_id").alias("away_team_id"),
        F.col("team_name").alias("away_team_name"),
        F.col("team_abbreviation").alias("away_team_abbreviation"),
        F.col("team_city").alias("away_team_city"),
    )
    j = games.join(home, "home_team_id", "left").join(away, "away_team_id", "left")
    hp, ap = F.col("home_points").cast("int"), F.col("away_points").cast("int")
    return j.select(
        "game_id",
        "season",
        "game_datetime_est",
        "game_type_id",
        "status_code",
        "venue_id",
        "home_team_id",
        "home_team_name",
        "home_team_abbreviation",
        "home_team_city",
        "away_team_id",
        "away_team_name",
        "away_team_abbreviation",
        "away_team_city",
        "home_points",
        "away_points",
        (hp - ap).alias("point_differential"),
        (hp + ap).alias("total_points"),
    )


def gold_player_info(
    players: DataFrame, teams: DataFrame, positions: DataFrame, countries: DataFrame, draft_picks: DataFrame
) -> DataFrame:
    """Player biography joined to team, position, country and the player's own draft pick."""
    team = teams.select("team_id", "team_name", "team_abbreviation", F.col("team_city"))
    own_pick = draft_picks.groupBy("player_id", "draftpick_id").agg(
        F.min(F.struct("draft_year", "draft_round", "draft_number")).alias("_pick")
    )
    j = (
        players.join(team, "team_id", "left")
        .join(F.broadcast(positions), "position_id", "left")
        .join(F.broadcast(countries), "country_id", "left")
        .join(own_pick, ["player_id", "draftpick_id"], "left")
    )
    return j.select(
        "player_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "first_name",
        "last_name",
        "team_id",
        "team_name",
        "team_abbreviation",
        "team_city",
        "position_id",
        "position_code",
        "country_id",
        "country_name",
        "affiliation_id",
        "draftpick_id",
        "is_draft_pick",
        F.col("_pick.draft_year").alias("draft_year"),
        F.col("_pick.draft_round").alias("draft_round"),
        F.col("_pick.draft_number").alias("draft_number"),
        "height_inches",
        "weight",
        "jersey_num",
        "birthdate",
        "age",
        "seasons_experience",
        "is_active",
        "season",
    )


def gold_player_boxscore(player_boxscore: DataFrame, games: DataFrame, teams: DataFrame, positions: DataFrame) -> DataFrame:
    """Player lines with game context, team and opponent names, position and shooting ratios.

    A zero or null attempt count divides by 1.
    """
    g = games.select("game_id", "season", "game_datetime_est", "game_type_id", "home_team_id", "away_team_id")
    j = player_boxscore.join(g, "game_id", "left")
    j = j.withColumn("is_home", F.col("team_id") == F.col("home_team_id")).withColumn(
        "opponent_team_id", F.when(F.col("is_home"), F.col("away_team_id")).otherwise(F.col("home_team_id"))
    )
    j = j.join(_team_names(teams, "", "team_id").drop("team_abbreviation"), "team_id", "left")
    opp = teams.select(F.col("team_id").alias("opponent_team_id"), F.col("team_name").alias("opponent_team_name"))
    # Grouped to unique keys, the codes are not even looked up where no caller uses them.
    codes = positions.groupBy("position_id").agg(F.min("position_code").alias("position_code"))
    j = j.join(opp, "opponent_team_id", "left").join(codes, "position_id", "left")
    line_cols = [c for c in player_boxscore.columns if c not in ("game_id", "player_id", "team_id")]
    return j.select(
        "game_id",
        "player_id",
        "team_id",
        "season",
        "game_datetime_est",
        "game_type_id",
        "is_home",
        "opponent_team_id",
        "team_name",
        "opponent_team_name",
        "position_code",
        *line_cols,
        ratio_by_one("fgm", "fga").alias("fg_pct"),
        ratio_by_one("fg3m", "fg3a").alias("fg3_pct"),
        ratio_by_one("ftm", "fta").alias("ft_pct"),
    )


# Per-game means of a player's season and the statistics they are taken of.
SEASON_MEANS = (("mpg", "minutes"), ("ppg", "pts"), ("rpg", "reb"), ("apg", "ast"), ("spg", "stl"), ("bpg", "blk"), ("tpg", "tov"))


def unrounded_season_averages(player_boxscore: DataFrame) -> DataFrame:
    """Per player and season over played lines: games, per-game means, shooting totals and ratios, not rounded.

    A zero attempt total divides by 1. The aggregation is combined map-side, so a player with a
    very large share of lines costs one buffer per task.
    """
    played = player_boxscore.where(
        F.col("played_flag") & F.col("player_id").isNotNull() & F.col("season").isNotNull()
    )
    sums = [("fgm_total", "fgm"), ("fga_total", "fga"), ("fg3m_total", "fg3m"), ("fg3a_total", "fg3a"), ("ftm_total", "ftm"), ("fta_total", "fta")]
    # Minutes are whole hundredths of a second, so they are summed exactly as
    # integers; the mean then does not depend on the order of addition.
    hundredths = F.round(F.col("minutes") * 6000).cast("bigint")
    agg = played.groupBy("player_id", "season").agg(
        F.count(F.col("game_id")).alias("gp"),
        (F.sum(hundredths) / F.count(hundredths) / F.lit(6000.0)).alias("mpg"),
        *[F.avg(c).alias(n) for n, c in SEASON_MEANS if n != "mpg"],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for n, c in sums],
    )
    return agg.select(
        "*",
        ratio_by_one("fgm_total", "fga_total").alias("fg_pct"),
        ratio_by_one("fg3m_total", "fg3a_total").alias("three_pct"),
        ratio_by_one("ftm_total", "fta_total").alias("ft_pct"),
    )


def player_season_averages(player_boxscore: DataFrame) -> DataFrame:
    """`unrounded_season_averages` with means and ratios rounded to 2 decimals, half to even."""
    rounded = {n for n, _ in SEASON_MEANS} | {"fg_pct", "three_pct", "ft_pct"}
    averages = unrounded_season_averages(player_boxscore)
    return averages.select(*[round_half_even(c, 2).alias(c) if c in rounded else c for c in averages.columns])


def team_standings(team_games: DataFrame, teams: DataFrame, game_type_id: int = 1) -> DataFrame:
    """Standings per team and season over one game type (regular season by default).

    A tie or a missing opponent counts as a game but neither a win nor a loss.
    Means round half away from zero, as SQL ROUND does.
    """
    rows = team_games.where(F.col("game_type_id") == game_type_id)
    agg = rows.groupBy("team_id", "season").agg(
        F.count(F.lit(1)).alias("games_played"),
        F.count_if(F.col("pts") > F.col("opp_pts")).alias("wins"),
        F.count_if(F.col("pts") < F.col("opp_pts")).alias("losses"),
        F.avg("pts").alias("_for"),
        F.avg("opp_pts").alias("_against"),
    )
    names = teams.select(
        "team_id", F.col("team_name").alias("team_name_team"), F.col("team_abbreviation").alias("team_abbreviation_team")
    )
    j = agg.join(names, "team_id", "left")
    return j.select(
        "team_id",
        "team_name_team",
        "team_abbreviation_team",
        "season",
        F.col("games_played").cast("bigint"),
        F.col("wins").cast("bigint"),
        F.col("losses").cast("bigint"),
        F.round("_for", 2).alias("avg_points_for"),
        F.round("_against", 2).alias("avg_points_against"),
    ).orderBy(F.col("wins").desc(), F.col("avg_points_for").desc(), "team_id", "season")


# Regular-season standings stated directly over the raw feeds (DuckDB SQL),
# used to cross-check `team_standings`. Team names take the first non-null
# sighting by source (home, away, roster) and then row order.
TEAM_STANDINGS_SQL = """
WITH sched AS (
  SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id, row_number() OVER () AS rn FROM schedule
), games AS (
  SELECT game_id, min(season) AS season,
         min(CASE seasonType WHEN 'Pre Season' THEN 0 WHEN 'Preseason' THEN 0 WHEN 'Regular Season' THEN 1
                             WHEN 'All-Star' THEN 2 WHEN 'Playoffs' THEN 3 WHEN 'PlayIn' THEN 3 ELSE 1 END) AS game_type_id
  FROM sched WHERE game_id IS NOT NULL AND game_id <> 0 GROUP BY game_id
), docs AS (
  SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id FROM box_scores
), one AS (
  SELECT * FROM docs WHERE game_id > 0
    AND game_id IN (SELECT game_id FROM docs WHERE game_id > 0 GROUP BY game_id HAVING count(*) = 1)
), tt AS (
  SELECT game_id, homeTeam_teamId AS team_id, true AS is_home, homeTeam_statistics_points AS pts FROM one WHERE homeTeam_teamId IS NOT NULL
  UNION ALL
  SELECT game_id, awayTeam_teamId, false, awayTeam_statistics_points FROM one WHERE awayTeam_teamId IS NOT NULL
), tg AS (
  SELECT tt.*, g.season, g.game_type_id, count(*) OVER (PARTITION BY tt.game_id) AS n FROM tt JOIN games g USING (game_id)
), paired AS (
  SELECT a.team_id, a.season, a.pts, CASE WHEN a.n = 2 THEN b.pts END AS opp_pts
  FROM tg a LEFT JOIN tg b ON a.game_id = b.game_id AND a.is_home <> b.is_home AND a.n = 2
  WHERE a.game_type_id = 1
), sightings AS (
  SELECT homeTeam_teamId AS team_id, 0 AS src, rn, homeTeam_teamName AS team_name, homeTeam_teamTricode AS abbr FROM sched
  UNION ALL SELECT awayTeam_teamId, 1, rn, awayTeam_teamName, awayTeam_teamTricode FROM sched
  UNION ALL SELECT TEAM_ID, 2, row_number() OVER (), TEAM_NAME, TEAM_ABBREVIATION FROM rosters
), names AS (
  SELECT team_id,
         coalesce(arg_min(team_name, src * 1000000000 + rn) FILTER (WHERE team_name IS NOT NULL), '') AS team_name_team,
         coalesce(arg_min(abbr, src * 1000000000 + rn) FILTER (WHERE abbr IS NOT NULL), '') AS team_abbreviation_team
  FROM sightings WHERE team_id IS NOT NULL AND team_id <> 0 GROUP BY team_id
  UNION ALL SELECT 0, 'Free Agents', 'FA'
)
SELECT p.team_id, n.team_name_team, n.team_abbreviation_team, CAST(p.season AS SMALLINT) AS season,
       count(*) AS games_played,
       count(*) FILTER (WHERE p.pts > p.opp_pts) AS wins,
       count(*) FILTER (WHERE p.pts < p.opp_pts) AS losses,
       round(avg(p.pts), 2) AS avg_points_for,
       round(avg(p.opp_pts), 2) AS avg_points_against
FROM paired p LEFT JOIN names n USING (team_id)
GROUP BY ALL
"""

# Season averages of played player lines stated over the raw feeds (DuckDB SQL),
# used to cross-check `player_season_averages`; means round half to even.
PLAYER_SEASON_AVERAGES_SQL = """
WITH games AS (
  SELECT TRY_CAST(trim(gameId) AS BIGINT) AS game_id, min(season) AS season FROM schedule
  WHERE TRY_CAST(trim(gameId) AS BIGINT) IS NOT NULL AND TRY_CAST(trim(gameId) AS BIGINT) <> 0 GROUP BY 1
), docs AS (
  SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id FROM box_scores
), one AS (
  SELECT * FROM docs WHERE game_id > 0
    AND game_id IN (SELECT game_id FROM docs WHERE game_id > 0 GROUP BY game_id HAVING count(*) = 1)
), sides AS (
  SELECT game_id, unnest(homeTeam_players) AS p FROM one WHERE homeTeam_teamId IS NOT NULL
  UNION ALL SELECT game_id, unnest(awayTeam_players) FROM one WHERE awayTeam_teamId IS NOT NULL
), lines AS (
  SELECT s.game_id, p.personId AS player_id, g.season,
    CASE WHEN starts_with(p.statistics.minutes, 'PT') THEN
      coalesce(TRY_CAST(regexp_extract(p.statistics.minutes, '^PT(?:(\\d+)H)?(?:(\\d+)M)?(?:(\\d+(?:\\.\\d+)?)S)?', 1) AS DOUBLE), 0) * 60
      + coalesce(TRY_CAST(regexp_extract(p.statistics.minutes, '^PT(?:(\\d+)H)?(?:(\\d+)M)?(?:(\\d+(?:\\.\\d+)?)S)?', 2) AS DOUBLE), 0)
      + coalesce(TRY_CAST(regexp_extract(p.statistics.minutes, '^PT(?:(\\d+)H)?(?:(\\d+)M)?(?:(\\d+(?:\\.\\d+)?)S)?', 3) AS DOUBLE), 0) / 60
    END AS minutes,
    p.statistics.points AS pts, p.statistics.reboundsTotal AS reb, p.statistics.assists AS ast,
    p.statistics.steals AS stl, p.statistics.blocks AS blk, p.statistics.turnovers AS tov,
    p.statistics.fieldGoalsMade AS fgm, p.statistics.fieldGoalsAttempted AS fga,
    p.statistics.threePointersMade AS fg3m, p.statistics.threePointersAttempted AS fg3a,
    p.statistics.freeThrowsMade AS ftm, p.statistics.freeThrowsAttempted AS fta
  FROM sides s LEFT JOIN games g USING (game_id)
  WHERE p.played = '1'
), agg AS (
  SELECT player_id, season, count(*) AS gp, sum(round(minutes * 6000)::BIGINT) / count(minutes) / 6000.0 AS mpg, avg(pts) AS ppg, avg(reb) AS rpg, avg(ast) AS apg,
         avg(stl) AS spg, avg(blk) AS bpg, avg(tov) AS tpg,
         coalesce(sum(fgm), 0)::BIGINT AS fgm_total, coalesce(sum(fga), 0)::BIGINT AS fga_total,
         coalesce(sum(fg3m), 0)::BIGINT AS fg3m_total, coalesce(sum(fg3a), 0)::BIGINT AS fg3a_total,
         coalesce(sum(ftm), 0)::BIGINT AS ftm_total, coalesce(sum(fta), 0)::BIGINT AS fta_total
  FROM lines WHERE player_id IS NOT NULL AND season IS NOT NULL GROUP BY player_id, season
)
SELECT player_id, CAST(season AS SMALLINT) AS season, gp,
  round_even(mpg * 100, 0) / 100 AS mpg, round_even(ppg * 100, 0) / 100 AS ppg, round_even(rpg * 100, 0) / 100 AS rpg,
  round_even(apg * 100, 0) / 100 AS apg, round_even(spg * 100, 0) / 100 AS spg, round_even(bpg * 100, 0) / 100 AS bpg,
  round_even(tpg * 100, 0) / 100 AS tpg,
  fgm_total, fga_total, fg3m_total, fg3a_total, ftm_total, fta_total,
  round_even(fgm_total / CASE WHEN fga_total = 0 THEN 1 ELSE fga_total END * 100, 0) / 100 AS fg_pct,
  round_even(fg3m_total / CASE WHEN fg3a_total = 0 THEN 1 ELSE fg3a_total END * 100, 0) / 100 AS three_pct,
  round_even(ftm_total / CASE WHEN fta_total = 0 THEN 1 ELSE fta_total END * 100, 0) / 100 AS ft_pct
FROM agg
"""

# Every game with both teams' names, differential and total, stated over the raw
# feeds, for `gold_game_summary`. A game keeps its last schedule listing; null
# scores are filled from single-document box-score points; names take the first
# non-null sighting by source (home, away, roster), then row order.
GOLD_GAME_SUMMARY_SQL = """
WITH sched AS (
  SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id, row_number() OVER () AS rn FROM schedule
), last AS (
  SELECT game_id, season::SMALLINT AS season,
         TRY_CAST(regexp_replace(trim(gameDateTimeEst), 'Z$', '') AS TIMESTAMP) AS game_datetime_est,
         CAST(CASE seasonType WHEN 'Pre Season' THEN 0 WHEN 'Preseason' THEN 0 WHEN 'Regular Season' THEN 1
              WHEN 'All-Star' THEN 2 WHEN 'Playoffs' THEN 3 WHEN 'PlayIn' THEN 3 ELSE 1 END AS TINYINT) AS game_type_id,
         gameStatus::TINYINT AS status_code, homeTeam_teamId AS home_team_id, awayTeam_teamId AS away_team_id,
         TRY_CAST(homeTeam_score AS SMALLINT) AS hs, TRY_CAST(awayTeam_score AS SMALLINT) AS aws
  FROM sched WHERE game_id IS NOT NULL AND game_id <> 0
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY rn DESC) = 1
), docs AS (
  SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id FROM box_scores
), one AS (
  SELECT * FROM docs WHERE game_id > 0
    AND game_id IN (SELECT game_id FROM docs WHERE game_id > 0 GROUP BY game_id HAVING count(*) = 1)
), box AS (
  SELECT game_id,
         max(CASE WHEN homeTeam_teamId IS NOT NULL THEN homeTeam_statistics_points END) AS bh,
         max(CASE WHEN awayTeam_teamId IS NOT NULL THEN awayTeam_statistics_points END) AS ba
  FROM one GROUP BY game_id
), sightings AS (
  SELECT homeTeam_teamId AS team_id, 0 AS src, rn, homeTeam_teamName AS team_name, homeTeam_teamTricode AS abbr FROM sched
  UNION ALL SELECT awayTeam_teamId, 1, rn, awayTeam_teamName, awayTeam_teamTricode FROM sched
  UNION ALL SELECT TEAM_ID, 2, row_number() OVER (), TEAM_NAME, TEAM_ABBREVIATION FROM rosters
), names AS (
  SELECT team_id,
         coalesce(arg_min(team_name, src * 1000000000 + rn) FILTER (WHERE team_name IS NOT NULL), '') AS team_name,
         coalesce(arg_min(abbr, src * 1000000000 + rn) FILTER (WHERE abbr IS NOT NULL), '') AS abbr
  FROM sightings WHERE team_id IS NOT NULL AND team_id <> 0 GROUP BY team_id
  UNION ALL SELECT 0, 'Free Agents', 'FA'
), scored AS (
  SELECT l.*, coalesce(hs, bh)::SMALLINT AS home_points, coalesce(aws, ba)::SMALLINT AS away_points
  FROM last l LEFT JOIN box b USING (game_id)
)
SELECT g.game_id, g.season, g.game_datetime_est, g.game_type_id, g.status_code,
       g.home_team_id, h.team_name AS home_team_name, h.abbr AS home_team_abbreviation,
       g.away_team_id, a.team_name AS away_team_name, a.abbr AS away_team_abbreviation,
       g.home_points, g.away_points,
       (g.home_points::INT - g.away_points::INT) AS point_differential, (g.home_points::INT + g.away_points::INT) AS total_points
FROM scored g LEFT JOIN names h ON h.team_id = g.home_team_id LEFT JOIN names a ON a.team_id = g.away_team_id
"""

# One row per game and team side with names and the opponent, stated over the
# raw feeds, for `gold_team_games`. The opponent is set only when the game has
# exactly two team rows.
GOLD_TEAM_GAMES_SQL = """
WITH sched AS (
  SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id, row_number() OVER () AS rn FROM schedule
), games AS (
  SELECT game_id, season::SMALLINT AS season,
         TRY_CAST(regexp_replace(trim(gameDateTimeEst), 'Z$', '') AS TIMESTAMP) AS game_datetime_est,
         CAST(CASE seasonType WHEN 'Pre Season' THEN 0 WHEN 'Preseason' THEN 0 WHEN 'Regular Season' THEN 1
              WHEN 'All-Star' THEN 2 WHEN 'Playoffs' THEN 3 WHEN 'PlayIn' THEN 3 ELSE 1 END AS TINYINT) AS game_type_id,
         gameStatus::TINYINT AS status_code
  FROM sched WHERE game_id IS NOT NULL AND game_id <> 0
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY rn DESC) = 1
), docs AS (
  SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id FROM box_scores
), one AS (
  SELECT * FROM docs WHERE game_id > 0
    AND game_id IN (SELECT game_id FROM docs WHERE game_id > 0 GROUP BY game_id HAVING count(*) = 1)
), tt AS (
  SELECT game_id, homeTeam_teamId AS team_id, true AS is_home, homeTeam_statistics_points::SMALLINT AS pts,
         homeTeam_statistics_reboundsTotal::SMALLINT AS reb, homeTeam_statistics_assists::SMALLINT AS ast
  FROM one WHERE homeTeam_teamId IS NOT NULL
  UNION ALL
  SELECT game_id, awayTeam_teamId, false, awayTeam_statistics_points::SMALLINT, awayTeam_statistics_reboundsTotal::SMALLINT,
         awayTeam_statistics_assists::SMALLINT
  FROM one WHERE awayTeam_teamId IS NOT NULL
), tg AS (
  SELECT tt.*, g.season, g.game_datetime_est, g.game_type_id, g.status_code, count(*) OVER (PARTITION BY tt.game_id) AS n
  FROM tt JOIN games g USING (game_id)
), sightings AS (
  SELECT homeTeam_teamId AS team_id, 0 AS src, rn, homeTeam_teamName AS team_name, homeTeam_teamTricode AS abbr FROM sched
  UNION ALL SELECT awayTeam_teamId, 1, rn, awayTeam_teamName, awayTeam_teamTricode FROM sched
  UNION ALL SELECT TEAM_ID, 2, row_number() OVER (), TEAM_NAME, TEAM_ABBREVIATION FROM rosters
), names AS (
  SELECT team_id,
         coalesce(arg_min(team_name, src * 1000000000 + rn) FILTER (WHERE team_name IS NOT NULL), '') AS team_name,
         coalesce(arg_min(abbr, src * 1000000000 + rn) FILTER (WHERE abbr IS NOT NULL), '') AS abbr
  FROM sightings WHERE team_id IS NOT NULL AND team_id <> 0 GROUP BY team_id
  UNION ALL SELECT 0, 'Free Agents', 'FA'
), paired AS (
  SELECT a.*, CASE WHEN a.n = 2 THEN b.team_id END AS opp_team_id, CASE WHEN a.n = 2 THEN b.pts END AS opp_pts
  FROM tg a LEFT JOIN tg b ON a.game_id = b.game_id AND a.is_home <> b.is_home AND a.n = 2
)
SELECT p.game_id, p.team_id, p.season, p.game_datetime_est, p.game_type_id, p.status_code, p.is_home, p.pts, p.reb, p.ast,
       t.team_name, t.abbr AS team_abbreviation, p.opp_team_id, o.team_name AS opp_team_name,
       o.abbr AS opp_team_abbreviation, p.opp_pts
FROM paired p LEFT JOIN names t ON t.team_id = p.team_id LEFT JOIN names o ON o.team_id = p.opp_team_id
"""
