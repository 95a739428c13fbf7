"""Team ratings: average margins corrected for the strength of the opponents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGULAR_SEASON, FINAL = 1, 3


def solve_ratings(teams: np.ndarray, opponents: np.ndarray, games: np.ndarray, margins: np.ndarray) -> pd.DataFrame:
    """Ratings r with games_i * r_i - sum over opponents j of games_ij * r_j = total margin of i.

    One entry per ordered pair of teams that met. The system is solved by conjugate gradients from
    zero. Every step then sums to zero within each group of linked teams, and so do the ratings.
    """
    ids, pair = np.unique(np.concatenate([teams, opponents]), return_inverse=True)
    own, other = pair[: len(teams)], pair[len(teams) :]
    played = np.bincount(own, games, len(ids))
    total = np.bincount(own, margins, len(ids))
    ratings, residual = np.zeros(len(ids)), total.astype(float)
    step, size = residual.copy(), residual @ residual
    target = 1e-20 * size
    # Without rounding, as many steps as teams are enough.
    for _ in range(10 * len(ids)):
        if size <= target:
            break
        moved = played * step - np.bincount(own, games * step[other], len(ids))
        length = size / (step @ moved)
        ratings, residual = ratings + length * step, residual - length * moved
        size, last = residual @ residual, size
        step = residual + size / last * step
    strength = np.bincount(own, games * ratings[other], len(ids)) / played
    columns = {"team_id": ids, "games": played.astype("int64"), "avg_margin": total / played}
    return pd.DataFrame(columns | {"schedule_strength": strength, "rating": ratings})


def team_ratings(games: DataFrame) -> DataFrame:
    """Per season and team: games, avg_margin, schedule_strength and rating, their sum.

    Over finished regular-season games with both scores and two different teams. schedule_strength is the
    mean rating of the opponents, each counted once a game. Within a group of teams linked by games, the
    ratings have the mean 0. Games are summed per pair of teams first, so a season's task holds one row for
    each pair that met, however many games there were.
    """
    counted = games.where((F.col("game_type_id") == REGULAR_SEASON) & (F.col("status_code") == FINAL))
    counted = counted.where("home_points is not null and away_points is not null and home_team_id <> away_team_id")
    margin = F.col("home_points").cast("bigint") - F.col("away_points")
    views = [
        F.struct(F.col("home_team_id").alias("team"), F.col("away_team_id").alias("opponent"), margin.alias("margin")),
        F.struct(F.col("away_team_id").alias("team"), F.col("home_team_id").alias("opponent"), (-margin).alias("margin")),
    ]
    pairs = counted.select("season", F.inline(F.array(*views))).groupBy("season", "team", "opponent").agg(
        F.count("*").alias("games"), F.sum("margin").alias("margin")
    )

    def rate(season: pd.DataFrame) -> pd.DataFrame:
        # In a fixed order, so that reruns agree to the last digit.
        season = season.sort_values(["team", "opponent"])
        rated = solve_ratings(*(season[c].to_numpy() for c in ("team", "opponent", "games", "margin")))
        rated.insert(0, "season", season["season"].iloc[0])
        return rated

    return pairs.groupBy("season").applyInPandas(
        rate, "season smallint, team_id bigint, games bigint, avg_margin double, schedule_strength double, rating double"
    )
