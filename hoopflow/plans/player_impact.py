"""Player impact: points a player adds to the margin per full game, corrected for team-mates and opponents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopflow.session import shared_dir

REGULAR_SEASON, FINAL = 1, 3
FULL_GAME = 48
# Largest error of an impact, in points.
TOLERANCE = 1e-4
PLAYER = ["season", "player_id"]


def minutes_on_side(lines: DataFrame, games: DataFrame) -> DataFrame:
    """Lines with playing time of the games that count, with `share` of a full game (negative for the away side) and margin.

    A game counts if it is a finished regular-season game with both scores and two different teams that
    each have such lines.
    """
    counted = games.where((F.col("game_type_id") == REGULAR_SEASON) & (F.col("status_code") == FINAL))
    counted = counted.where("season is not null and home_team_id <> away_team_id").select(
        "game_id", "season", "home_team_id", "away_team_id", (F.col("home_points").cast("double") - F.col("away_points")).alias("margin")
    )
    played = lines.where("minutes > 0 and player_id is not null").select("game_id", "team_id", "player_id", "minutes")
    sided = played.join(counted.where("margin is not null"), "game_id").where("team_id in (home_team_id, away_team_id)")
    side = F.when(F.col("team_id") == F.col("home_team_id"), 1.0).otherwise(-1.0)
    sided = sided.select("game_id", *PLAYER, "minutes", "margin", (side * F.col("minutes") / FULL_GAME).alias("share"))
    both = sided.groupBy("game_id").agg(F.min("share").alias("low"), F.max("share").alias("high")).where("low < 0 and high > 0")
    return sided.join(both, "game_id", "left_semi")


def player_impact(lines: DataFrame, games: DataFrame, penalty: float = 100.0) -> DataFrame:
    """Per season and player: games, minutes and impact, the ridge estimate of points added per 48 minutes.

    A game's margin is the season's home edge plus each side's impacts weighted by minutes. Impacts minimise
    the squared errors plus `penalty` times their own squares; the home edge is not penalised.

    The linear system is solved by conjugate gradients. Each step is one pass of joins and sums over the lines, for all
    seasons at once; the driver sees four sums a step. The home edge is eliminated: it shifts a season's
    fitted margins by their mean, which follows from each player's sum of shares. No error can exceed the length of
    the residual divided by the penalty, so the steps end once that is small enough.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    shared_dir(lines.sparkSession)
    rows = minutes_on_side(lines, games).checkpoint()
    seasons = rows.select("season", "game_id", "margin").distinct().groupBy("season")
    seasons = seasons.agg(F.count("*").alias("n"), F.avg("margin").alias("mean_margin"))
    players = rows.join(seasons, "season").groupBy(*PLAYER).agg(
        F.count("*").alias("games"),
        # Whole hundredths of a second, so that the total does not depend on the order of addition.
        (F.sum(F.round(F.col("minutes") * 6000).cast("bigint")) / 6000).alias("minutes"),
        F.sum("share").alias("shares"),
        F.first("n").alias("n"),
        F.sum(F.col("share") * (F.col("margin") - F.col("mean_margin"))).alias("residual"),
    )
    state = players.select("*", F.lit(0.0).alias("impact"), F.col("residual").alias("step")).checkpoint()
    keep = ["games", "minutes", "shares", "n"]
    while True:
        state = _with_moved(state, rows, penalty).checkpoint()
        size, along, across, moved = state.agg(
            F.sum(F.col("residual") * F.col("residual")),
            F.sum(F.col("step") * F.col("moved")),
            F.sum(F.col("residual") * F.col("moved")),
            F.sum(F.col("moved") * F.col("moved")),
        ).first()
        if not size or size**0.5 <= TOLERANCE * penalty:
            return state.select(*PLAYER, "games", "minutes", "impact")
        length = size / along
        turn = max(size - 2 * length * across + length**2 * moved, 0.0) / size
        residual = F.col("residual") - length * F.col("moved")
        state = state.select(
            *PLAYER,
            *keep,
            residual.alias("residual"),
            (F.col("impact") + length * F.col("step")).alias("impact"),
            (residual + turn * F.col("step")).alias("step"),
        )


def _with_moved(state: DataFrame, rows: DataFrame, penalty: float) -> DataFrame:
    """`state` with `moved`, the system's matrix applied to `step`."""
    steps = state.select(*PLAYER, "step")
    fitted = rows.join(steps, PLAYER).groupBy("game_id").agg(F.sum(F.col("share") * F.col("step")).alias("fitted"))
    back = rows.select("game_id", *PLAYER, "share").join(fitted, "game_id")
    back = back.groupBy(*PLAYER).agg(F.sum(F.col("share") * F.col("fitted")).alias("back"))
    means = state.groupBy("season").agg((F.sum(F.col("shares") * F.col("step")) / F.first("n")).alias("mean"))
    moved = F.col("back") - F.col("mean") * F.col("shares") + penalty * F.col("step")
    return state.join(back, PLAYER).join(means, "season").select(state["*"], moved.alias("moved"))
