"""Season projection: final wins and the chance to finish first, with the remaining games played out."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGULAR_SEASON, FINAL = 1, 3
STILL_OPEN = (1, 2)
# Seasons played out. The chance to finish first is then off by 0.0025 at most in two runs of three.
SIMULATIONS, PER_TASK = 40_000, 2_000


def season_pairs(games: DataFrame) -> DataFrame:
    """Per season and pair of teams that meet: games won by either and games still to be played.

    `team` is the lower id. Games without a season, without two different teams, cancelled ones and
    finished ones without two unequal scores are left out.
    """
    counted = games.where((F.col("game_type_id") == REGULAR_SEASON) & F.col("season").isNotNull())
    counted = counted.where("home_team_id <> away_team_id")
    finished = F.col("status_code") == FINAL
    home_is_lower = F.col("home_team_id") < F.col("away_team_id")
    home_won, away_won = F.col("home_points") > F.col("away_points"), F.col("home_points") < F.col("away_points")
    pairs = counted.groupBy(
        "season", F.least("home_team_id", "away_team_id").alias("team"), F.greatest("home_team_id", "away_team_id").alias("opponent")
    ).agg(
        F.count_if(finished & F.when(home_is_lower, home_won).otherwise(away_won)).alias("won"),
        F.count_if(finished & F.when(home_is_lower, away_won).otherwise(home_won)).alias("lost"),
        F.count_if(F.col("status_code").isin(*STILL_OPEN)).alias("remaining"),
    )
    return pairs.where("won + lost + remaining > 0")


def _play_out(pairs: pd.DataFrame) -> pd.DataFrame:
    """Standings of one season, and how many of PER_TASK simulated seasons each team ends first in."""
    # In a fixed order and from a fixed seed, so that reruns agree.
    pairs = pairs.sort_values(["team", "opponent"])
    season, part = int(pairs["season"].iloc[0]), int(pairs["part"].iloc[0])
    ids, place = np.unique(pairs[["team", "opponent"]].to_numpy().ravel(), return_inverse=True)
    own, other = place.reshape(-1, 2).T
    won, lost, left = (pairs[c].to_numpy() for c in ("won", "lost", "remaining"))

    def per_team(owns: np.ndarray, others: np.ndarray) -> np.ndarray:
        return np.bincount(own, owns, len(ids)) + np.bincount(other, others, len(ids))

    wins, losses = per_team(won, lost), per_team(lost, won)
    strength = (wins + 1) / (wins + losses + 2)
    ahead, behind = strength[own] * (1 - strength[other]), strength[other] * (1 - strength[own])
    chance = ahead / (ahead + behind)
    random = np.random.default_rng([season, part])
    final = np.repeat(wins.astype("int64")[:, None], PER_TASK, axis=1)
    for i in np.flatnonzero(left):
        taken = random.binomial(left[i], chance[i], PER_TASK)
        final[own[i]] += taken
        final[other[i]] += left[i] - taken
    first = final == final.max(axis=0)
    return pd.DataFrame(
        {
            "season": season,
            "team_id": ids,
            "wins": wins.astype("int64"),
            "losses": losses.astype("int64"),
            "remaining": per_team(left, left).astype("int64"),
            "expected_wins": wins + per_team(left * chance, left * (1 - chance)),
            "firsts": (first / first.sum(axis=0)).sum(axis=1),
        }
    )


def project_season(games: DataFrame) -> DataFrame:
    """Per season with games to play and team: wins, losses, remaining, expected_wins, first_chance.

    A team's strength is (wins + 1) / (results + 2), and two teams' chances to beat each other follow from
    their strengths. expected_wins is exact. first_chance comes from 40,000 simulated seasons; teams that tie
    for the most wins share the first place. Games are summed per pair of teams first, so the simulation's
    work depends on the pairs that meet, and its tasks each play a part of the seasons.
    """
    pairs = season_pairs(games)
    unfinished = pairs.groupBy("season").agg(F.sum("remaining").alias("to_play")).where("to_play > 0")
    parts = F.explode(F.sequence(F.lit(0), F.lit(SIMULATIONS // PER_TASK - 1))).alias("part")
    played = (
        pairs.join(unfinished, "season", "left_semi")
        .select("*", parts)
        .groupBy("season", "part")
        .applyInPandas(
            _play_out,
            "season smallint, team_id bigint, wins bigint, losses bigint, remaining bigint, expected_wins double, firsts double",
        )
    )
    # Decimals add up to the same sum in any order.
    firsts = F.sum(F.col("firsts").cast("decimal(20,10)")).cast("double")
    return played.groupBy("season", "team_id").agg(
        *[F.max(c).alias(c) for c in ("wins", "losses", "remaining", "expected_wins")],
        (firsts / SIMULATIONS).alias("first_chance"),
    )
