"""Win probability: how likely the home side is to win, at every event of a finished game."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopflow.functions import duration_minutes

FINAL = 3
# One game in so many is kept for measuring the error.
HELD_OUT = 5
# Margins beyond this count as this; it bounds the table that the model is fitted to.
LARGEST_MARGIN = 60


def game_states(events: DataFrame, games: DataFrame) -> DataFrame:
    """Margin and minutes left as known at each event of decided games, with the outcome.

    Missing scores, periods and clocks take the last value seen in the game; before any, the game is level
    and whole. Overtimes count the minutes left in them.
    """
    finished = games.where(F.col("status_code") == FINAL).select("game_id")
    rows = events.join(finished, "game_id", "left_semi")
    scored = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    margin = F.when(scored, F.col("home_score").cast("int") - F.col("away_score"))
    last = F.max_by("_margin", F.when(F.col("_margin").isNotNull(), F.col("event_num")))
    rows = rows.select(
        "game_id",
        "event_num",
        margin.alias("_margin"),
        (F.greatest(4 - F.col("period"), F.lit(0)) * 12 + duration_minutes("pc_time")).alias("_left"),
    )
    outcomes = rows.groupBy("game_id").agg(last.alias("final")).where("final <> 0")
    so_far = Window.partitionBy("game_id").orderBy("event_num").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(outcomes, "game_id").select(
        "game_id",
        "event_num",
        (F.col("game_id") % HELD_OUT == 0).alias("held_out"),
        (F.col("final") > 0).alias("home_won"),
        F.coalesce(F.last("_margin", ignorenulls=True).over(so_far), F.lit(0)).alias("margin"),
        F.coalesce(F.last("_left", ignorenulls=True).over(so_far), F.lit(48.0)).alias("minutes_left"),
    )


def _features(margin, minutes_left, sqrt) -> list:
    """A lead counts for more the less time is left; `margin` alone catches how steady leads are."""
    return [margin / sqrt(minutes_left + 0.5), margin / 10]


def fit(states: DataFrame, steps: int = 25) -> list[float]:
    """Weights (constant, then one per feature) of a logistic model, by Newton's method.

    Events are first counted by whole margin and minute. That table is bounded by the two scales, not by
    the games, so the fit itself is small.
    """
    margin = F.greatest(F.least("margin", F.lit(LARGEST_MARGIN)), F.lit(-LARGEST_MARGIN)).alias("margin")
    minute = F.least(F.floor("minutes_left"), F.lit(48)).alias("minute")
    counts = states.groupBy(margin, minute).agg(F.count("*").alias("n"), F.count_if("home_won").alias("won")).toPandas()
    if counts.empty:
        return [0.0, 0.0, 0.0]
    counts = counts.sort_values(["margin", "minute"]).astype(float)
    inputs = np.column_stack([np.ones(len(counts)), *_features(counts["margin"], counts["minute"] + 0.5, np.sqrt)])
    weights = np.zeros(inputs.shape[1])
    # A slight pull to zero keeps the weights finite when few games separate perfectly.
    pull = np.eye(len(weights))
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (counts["won"] - counts["n"] * chance) - pull @ weights
        curve = (inputs * (counts["n"] * chance * (1 - chance)).to_numpy()[:, None]).T @ inputs + pull
        weights = weights + np.linalg.solve(curve, slope)
    return [float(w) for w in weights]


def _chance(weights: list[float]) -> Column:
    margin = F.greatest(F.least("margin", F.lit(LARGEST_MARGIN)), F.lit(-LARGEST_MARGIN))
    terms = zip(weights[1:], _features(margin, F.greatest("minutes_left", F.lit(0.0)), F.sqrt))
    return 1 / (1 + F.exp(-sum((F.lit(w) * x for w, x in terms), F.lit(weights[0]))))


def win_probability(events: DataFrame, games: DataFrame) -> DataFrame:
    """Per event of each finished, decided game: game_id, event_num, held_out, home_won, home_win_probability.

    Games whose id is a multiple of 5 are held out: nothing is learned from them. A probability depends on
    the game up to its event alone.
    """
    states = game_states(events, games)
    weights = fit(states.where("not held_out"))
    return states.select("game_id", "event_num", "held_out", "home_won", _chance(weights).alias("home_win_probability"))


def held_out_error(probabilities: DataFrame) -> DataFrame:
    """Mean squared error over the events of held-out games, and that of always giving the other games' share of home wins."""
    share = probabilities.where("not held_out").groupBy("game_id").agg(F.first("home_won").alias("won"))
    known = share.agg(F.avg(F.col("won").cast("double"))).scalar()
    won = F.col("home_won").cast("double")
    return probabilities.where("held_out").withColumn("_share", known).agg(
        F.count_distinct("game_id").alias("games"),
        F.avg(F.pow(F.col("home_win_probability") - won, 2)).alias("error"),
        F.avg(F.pow(F.col("_share") - won, 2)).alias("constant_error"),
    )
