"""Player lines rebuilt from events where a game's box-score document is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINISHED = 3

COUNTS = ("fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb", "ast", "stl", "blk", "tov", "pf")


def sides_without_lines(games: DataFrame, player_lines: DataFrame) -> DataFrame:
    """(game_id, team_id) of the teams of finished games that have no player line."""
    teams = F.array_distinct(F.array("home_team_id", "away_team_id"))
    finished = games.where(F.col("status_code") == FINISHED).select("game_id", F.explode(teams).alias("team_id"))
    return finished.where("team_id is not null").join(player_lines, ["game_id", "team_id"], "left_anti")


def recover_box_scores(
    games: DataFrame, player_lines: DataFrame, events: DataFrame, event_types: DataFrame, event_actions: DataFrame
) -> DataFrame:
    """Counted statistics per player of each side of a finished game that has no player lines.

    Every player whom an event of the side names gets a line, with zeros for what never happened. An
    assist counts where a made basket names the player as its second. `events` holds each event once.
    """
    types = event_types.select(F.col("event_msg_type_id").alias("event_msg_type"), F.col("event_msg_type").alias("type"))
    actions = event_actions.select(F.col("event_action_type_id").alias("event_action_type"), F.col("event_action_type").alias("action"))
    # Most events belong to games with lines; they are left out before anything is looked up.
    rows = events.join(sides_without_lines(games, player_lines), ["game_id", "team_id"], "left_semi")
    rows = rows.join(types, "event_msg_type", "left").join(actions, "event_action_type", "left")

    made, shot = F.col("shot_result") == "Made", F.col("shot_result").isin("Made", "Missed")
    free, three = F.col("type").eqNullSafe("freethrow"), F.col("type") == "3pt"
    rebound = F.col("type") == "rebound"
    own = {
        "fgm": made & ~free,
        "fga": shot & ~free,
        "fg3m": made & three,
        "fg3a": shot & three,
        "ftm": made & free,
        "fta": shot & free,
        "oreb": rebound & (F.col("action") == "offensive"),
        "dreb": rebound & (F.col("action") == "defensive"),
        "reb": rebound,
        "stl": F.col("type") == "steal",
        "blk": F.col("type") == "block",
        "tov": F.col("type") == "turnover",
        "pf": F.col("type") == "foul",
    }

    def named(player: str, happened: dict):
        flags = [F.coalesce(happened.get(name, F.lit(False)), F.lit(False)).alias(name) for name in COUNTS]
        return F.struct(F.col(player).alias("player_id"), *flags)

    each = F.array(named("player1_id", own), named("player2_id", {"ast": made & ~free}))
    lines = rows.select("game_id", "team_id", F.inline(each)).where("player_id is not null")
    totals = lines.groupBy("game_id", "team_id", "player_id").agg(*[F.count_if(name).alias(name) for name in COUNTS])
    points = 2 * F.col("fgm") + F.col("fg3m") + F.col("ftm")
    return totals.select("game_id", "team_id", "player_id", points.alias("pts"), *COUNTS)
