"""Schema-driven flattening of the nested box-score game documents.

Team statistics are discovered from the flat `<side>Team_statistics_<field>`
columns and player statistics from the `statistics` struct of the player
records, so a feed that gains a field gains a column without code changes.
Both sides are unpivoted with one `inline` over the document scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopflow.functions import exact_mean, ratio_or_zero, round_half_even

SIDE_PREFIXES = (("home", "homeTeam_"), ("away", "awayTeam_"))


def team_stat_fields(box_scores: DataFrame) -> list[str]:
    """Statistic field names present for either side, in schema order."""
    fields: list[str] = []
    for _, prefix in SIDE_PREFIXES:
        head = f"{prefix}statistics_"
        for c in box_scores.columns:
            name = c[len(head):]
            if c.startswith(head) and name not in fields:
                fields.append(name)
    return fields


def flatten_team_stats(box_scores: DataFrame) -> DataFrame:
    """One row per document side: gameId, side, teamId and every statistic under its own name.

    Raw values and types; nothing is deduplicated; null team ids are kept.
    """
    fields = team_stat_fields(box_scores)
    types = dict((f.name, f.dataType) for f in box_scores.schema.fields)

    def side(label: str, prefix: str):
        cols = [F.lit(label).alias("side"), F.col(f"{prefix}teamId").alias("teamId")]
        for name in fields:
            c = f"{prefix}statistics_{name}"
            other = next((f"{p}statistics_{name}" for _, p in SIDE_PREFIXES if f"{p}statistics_{name}" in types), None)
            cols.append((F.col(c) if c in types else F.lit(None).cast(types[other])).alias(name))
        return F.struct(*cols)

    return box_scores.select("gameId", F.inline(F.array(*[side(s, p) for s, p in SIDE_PREFIXES])))


def flatten_player_stats(box_scores: DataFrame) -> DataFrame:
    """One row per listed player record: identity, status fields and every statistic, raw.

    Null and empty player arrays give no rows; nothing is deduplicated.
    """
    sides = box_scores.select(
        "gameId",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("side"), F.col(f"{p}teamId").alias("teamId"), F.col(f"{p}players").alias("players"))
                    for s, p in SIDE_PREFIXES
                ]
            )
        ),
    )
    lines = sides.select("gameId", "side", "teamId", F.explode("players").alias("p"))
    p_type = lines.schema["p"].dataType
    top = [f for f in p_type.fieldNames() if f != "statistics"]
    cols = [F.col(f"p.{f}").alias(f) for f in top]
    if "statistics" in p_type.fieldNames():
        cols += [F.col(f"p.statistics.{f}").alias(f) for f in p_type["statistics"].dataType.fieldNames()]
    return lines.select("gameId", "side", "teamId", *cols)


def played_lines(flat_players: DataFrame) -> DataFrame:
    """Flattened player records with played '1'."""
    return flat_players.where(F.col("played") == "1")


def league_averages(flat_players: DataFrame) -> DataFrame:
    """Count of played lines and their mean points, assists and rebounds."""
    return played_lines(flat_players).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("points").alias("pts_mean"),
        F.avg("assists").alias("ast_mean"),
        F.avg("reboundsTotal").alias("reb_mean"),
    )


def player_performance(flat_players: DataFrame, min_minutes: float | None = None) -> DataFrame:
    """Per player name and team over played lines with points: means, maxima, sums, percentages.

    Means round to 2 decimals, half to even. `min_minutes` is accepted and
    ignored, as in the source analysis.
    """
    rows = played_lines(flat_players).where(F.col("points").isNotNull())
    full = [("pts", "points"), ("ast", "assists"), ("reb", "reboundsTotal")]
    partial = [("stl", "steals"), ("blk", "blocks"), ("tov", "turnovers")]
    pct = [("fg_pct", "fieldGoalsPercentage"), ("fg3_pct", "threePointersPercentage"), ("ft_pct", "freeThrowsPercentage")]
    aggs = [F.count(F.lit(1)).alias("games")]
    for n, c in full:
        aggs += [round_half_even(F.avg(c), 2).alias(f"{n}_mean"), F.max(c).cast("int").alias(f"{n}_max"), F.sum(c).cast("bigint").alias(f"{n}_sum")]
    for n, c in partial:
        aggs += [round_half_even(F.avg(c), 2).alias(f"{n}_mean"), F.sum(c).cast("bigint").alias(f"{n}_sum")]
    for n, c in pct:
        aggs.append(round_half_even(exact_mean(c), 2).alias(f"{n}_mean"))
    return rows.groupBy("name", "teamId").agg(*aggs)


def top_performances(flat_players: DataFrame, k: int = 5) -> DataFrame:
    """The `k` played lines with the most points (ties by gameId, then personId)."""
    order = [F.col("points").desc_nulls_last(), F.col("gameId").asc_nulls_last(), F.col("personId").asc_nulls_last()]
    top = played_lines(flat_players).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "gameId", "personId", "name", "points")


def shooting_efficiency(flat_players: DataFrame) -> DataFrame:
    """Shooting ratios, true shooting and effective field goal percentage per played line.

    Each is 0 when its denominator is null or not positive.
    """
    rows = played_lines(flat_players)
    fga, fta = F.col("fieldGoalsAttempted"), F.col("freeThrowsAttempted")
    ts_den = F.lit(2.0) * (fga + F.lit(0.44) * fta)
    efg_num = F.col("fieldGoalsMade") + F.lit(0.5) * F.col("threePointersMade")
    return rows.select(
        "gameId",
        "personId",
        ratio_or_zero("fieldGoalsMade", "fieldGoalsAttempted").alias("fg_pct"),
        ratio_or_zero("threePointersMade", "threePointersAttempted").alias("fg3_pct"),
        ratio_or_zero("freeThrowsMade", "freeThrowsAttempted").alias("ft_pct"),
        ratio_or_zero(F.col("points"), ts_den).alias("ts_pct"),
        ratio_or_zero(efg_num, fga).alias("efg_pct"),
    )


# Cross-checks stated over the raw box-score documents (DuckDB SQL).
_PLAYER_RECORDS_SQL = """
WITH sides AS (
  SELECT gameId, unnest(homeTeam_players) AS p FROM box_scores
  UNION ALL SELECT gameId, unnest(awayTeam_players) FROM box_scores
), played AS (SELECT gameId, p.personId AS personId, p.name AS name, unnest(p.statistics) FROM sides WHERE p.played = '1')
"""

LEAGUE_AVERAGES_SQL = _PLAYER_RECORDS_SQL + """
SELECT count(*) AS lines, avg(points) AS pts_mean, avg(assists) AS ast_mean, avg(reboundsTotal) AS reb_mean FROM played
"""

TOP_PERFORMANCES_SQL = _PLAYER_RECORDS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY points DESC NULLS LAST, gameId, personId) AS INTEGER) AS rank, gameId, personId, name, points
FROM played ORDER BY points DESC NULLS LAST, gameId, personId LIMIT 5
"""

SHOOTING_EFFICIENCY_SQL = _PLAYER_RECORDS_SQL + """
SELECT gameId, personId,
  CASE WHEN fieldGoalsAttempted > 0 THEN fieldGoalsMade / fieldGoalsAttempted ELSE 0 END AS fg_pct,
  CASE WHEN threePointersAttempted > 0 THEN threePointersMade / threePointersAttempted ELSE 0 END AS fg3_pct,
  CASE WHEN freeThrowsAttempted > 0 THEN freeThrowsMade / freeThrowsAttempted ELSE 0 END AS ft_pct,
  CASE WHEN 2 * (fieldGoalsAttempted + 0.44 * freeThrowsAttempted) > 0
       THEN points / (2 * (fieldGoalsAttempted + 0.44 * freeThrowsAttempted)) ELSE 0 END AS ts_pct,
  CASE WHEN fieldGoalsAttempted > 0 THEN (fieldGoalsMade + 0.5 * threePointersMade) / fieldGoalsAttempted ELSE 0 END AS efg_pct
FROM played
"""

PLAYER_PERFORMANCE_SQL = _PLAYER_RECORDS_SQL + """
SELECT name, sides_team.teamId AS teamId, count(*) AS games,
  round_even(avg(points) * 100, 0) / 100 AS pts_mean, max(points) AS pts_max, sum(points)::BIGINT AS pts_sum,
  round_even(avg(assists) * 100, 0) / 100 AS ast_mean, max(assists) AS ast_max, sum(assists)::BIGINT AS ast_sum,
  round_even(avg(reboundsTotal) * 100, 0) / 100 AS reb_mean, max(reboundsTotal) AS reb_max, sum(reboundsTotal)::BIGINT AS reb_sum,
  round_even(avg(steals) * 100, 0) / 100 AS stl_mean, sum(steals)::BIGINT AS stl_sum,
  round_even(avg(blocks) * 100, 0) / 100 AS blk_mean, sum(blocks)::BIGINT AS blk_sum,
  round_even(avg(turnovers) * 100, 0) / 100 AS tov_mean, sum(turnovers)::BIGINT AS tov_sum,
  round_even(avg(fieldGoalsPercentage::DECIMAL(38, 12))::DOUBLE * 100, 0) / 100 AS fg_pct_mean,
  round_even(avg(threePointersPercentage::DECIMAL(38, 12))::DOUBLE * 100, 0) / 100 AS fg3_pct_mean,
  round_even(avg(freeThrowsPercentage::DECIMAL(38, 12))::DOUBLE * 100, 0) / 100 AS ft_pct_mean
FROM (
  SELECT t.teamId, t.p.name AS name, unnest(t.p.statistics) FROM (
    SELECT homeTeam_teamId AS teamId, unnest(homeTeam_players) AS p FROM box_scores
    UNION ALL SELECT awayTeam_teamId, unnest(awayTeam_players) FROM box_scores
  ) t WHERE t.p.played = '1' AND t.p.statistics.points IS NOT NULL
) sides_team
GROUP BY name, sides_team.teamId
"""

# Two rows per document, one per side, with the raw team statistics, for `flatten_team_stats`.
FLATTEN_TEAM_STATS_SQL = """
SELECT gameId, 'home' AS side, homeTeam_teamId AS teamId, homeTeam_statistics_minutes AS minutes,
       homeTeam_statistics_points AS points, homeTeam_statistics_assists AS assists,
       homeTeam_statistics_reboundsTotal AS reboundsTotal, homeTeam_statistics_pointsInThePaint AS pointsInThePaint
FROM box_scores
UNION ALL
SELECT gameId, 'away', awayTeam_teamId, awayTeam_statistics_minutes, awayTeam_statistics_points, awayTeam_statistics_assists,
       awayTeam_statistics_reboundsTotal, awayTeam_statistics_pointsInThePaint
FROM box_scores
"""

# One row per listed player record of every document, for `flatten_player_stats`.
FLATTEN_PLAYER_STATS_SQL = """
WITH recs AS (
  SELECT gameId, 'home' AS side, homeTeam_teamId AS teamId, unnest(homeTeam_players) AS p FROM box_scores
  UNION ALL
  SELECT gameId, 'away', awayTeam_teamId, unnest(awayTeam_players) FROM box_scores
)
SELECT gameId, side, teamId, p.personId AS personId, p.name AS name, p.starter AS starter, p.played AS played,
       p.statistics.minutes AS minutes, p.statistics.points AS points, p.statistics.assists AS assists,
       p.statistics.reboundsTotal AS reboundsTotal, p.statistics.fieldGoalsPercentage AS fieldGoalsPercentage
FROM recs
"""
