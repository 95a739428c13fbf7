"""Reports over the gold tables: team views, box scores, leaders, logs and searches.

Reports that the interactive pages ran for one selected game, team or
player are computed for all of them at once, with the selection as an
optional filter. Per-group "latest n" reports use `row_number() <= n`,
which Spark turns into a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopflow.functions import percent_label, round_half_up
from hoopflow.operators.ordering import top_n_per_group
from hoopflow.plans.dimensions import DIM_TEAMS_SQL
from hoopflow.plans.gold import GOLD_GAME_SUMMARY_SQL, GOLD_TEAM_GAMES_SQL, TEAM_STANDINGS_SQL
from hoopflow.plans.silver import SILVER_GAMES_SQL

FOCUS_TEAM_ID = 1600000000
FOCUS_TEAM_ABBREVIATION = "HBL"


# --- team views --------------------------------------------------------------


def games_by_type(team_games: DataFrame, game_type_id: int) -> DataFrame:
    """Team-game rows of one game type (0 preseason, 1 regular season, 3 playoffs)."""
    return team_games.where(F.col("game_type_id") == game_type_id)


def team_games(team_games: DataFrame, abbreviation: str = FOCUS_TEAM_ABBREVIATION, side: str = "all") -> DataFrame:
    """One team's team-game rows: all, home only or away only."""
    rows = team_games.where(F.col("team_abbreviation") == abbreviation)
    if side == "home":
        return rows.where(F.col("is_home"))
    if side == "away":
        return rows.where(~F.col("is_home"))
    if side != "all":
        raise ValueError(f"side must be all, home or away, not {side!r}")
    return rows


def team_roster(player_info: DataFrame, abbreviation: str = FOCUS_TEAM_ABBREVIATION) -> DataFrame:
    """A team's players, active or not, ordered by last name (nulls last)."""
    rows = player_info.where(F.col("team_abbreviation") == abbreviation)
    return rows.orderBy(F.col("last_name").asc_nulls_last(), "player_id")


def team_player_stats(player_boxscore: DataFrame, team_id: int = FOCUS_TEAM_ID) -> DataFrame:
    """Player-game rows recorded for one team, played or not."""
    return player_boxscore.where(F.col("team_id") == team_id)


def filter_team(schedule: DataFrame, team: str | int = FOCUS_TEAM_ABBREVIATION) -> DataFrame:
    """Schedule rows where either side's tricode (exact) or team id equals `team`."""
    conds = []
    text = str(team)
    for side in ("homeTeam_", "awayTeam_"):
        if f"{side}teamTricode" in schedule.columns:
            conds.append(F.col(f"{side}teamTricode") == text)
        if f"{side}teamId" in schedule.columns and text.lstrip("-").isdigit():
            conds.append(F.col(f"{side}teamId") == int(text))
    if not conds:
        return schedule.where(F.lit(False))
    cond = conds[0]
    for c in conds[1:]:
        cond = cond | c
    return schedule.where(F.coalesce(cond, F.lit(False)))


def team_counts(teams: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Home, away and total games and roster size per team (zero where none)."""
    sides = games.select(
        F.inline(
            F.array(
                F.struct(F.col("home_team_id").alias("team_id"), F.lit(1).alias("home"), F.lit(0).alias("away")),
                F.struct(F.col("away_team_id").alias("team_id"), F.lit(0).alias("home"), F.lit(1).alias("away")),
            )
        )
    )
    game_counts = sides.groupBy("team_id").agg(F.sum("home").alias("home_games"), F.sum("away").alias("away_games"))
    roster = players.groupBy("team_id").agg(F.count(F.lit(1)).alias("roster_size"))
    j = teams.select("team_id").join(game_counts, "team_id", "left").join(roster, "team_id", "left")
    home = F.coalesce("home_games", F.lit(0)).cast("bigint")
    away = F.coalesce("away_games", F.lit(0)).cast("bigint")
    return j.select(
        "team_id",
        home.alias("home_games"),
        away.alias("away_games"),
        (home + away).alias("total_games"),
        F.coalesce("roster_size", F.lit(0)).cast("bigint").alias("roster_size"),
    )


def team_season_averages(averages: DataFrame, player_info: DataFrame, team_id: int = FOCUS_TEAM_ID) -> DataFrame:
    """Season averages of the players now on a team's roster, games for other teams included."""
    roster = player_info.where(F.col("team_id") == team_id).select("player_id", "full_name", "position_code")
    return averages.join(roster, "player_id", "inner").select(
        "player_id", "season", "full_name", "position_code", *[c for c in averages.columns if c not in ("player_id", "season")]
    )


EFFICIENCY_FIGURES = ("minutes_total", "pts", "fgm", "fga", "fg3m", "ftm", "fta", "oreb", "dreb", "tov")


def team_efficiency(team_games: DataFrame) -> DataFrame:
    """Pace, ratings per 100 possessions and the four factors per season, game type and team.

    All come from totals over the team's games, not from means of games. A game with a missing figure on either
    side counts for neither. A denominator that is not positive gives 0.
    """
    game = Window.partitionBy("game_id", "season", "game_type_id")
    figures = [F.col(name).cast("double") for name in EFFICIENCY_FIGURES]
    complete = F.array_size(F.filter(F.array(*figures), lambda x: x.isNull())) == 0
    both = team_games.where("opp_team_id is not null").withColumn("_sides", F.count_if(complete).over(game)).where("_sides = 2")
    # The game's sum less the team's own figure is the opponent's.
    totals = both.select(
        "season",
        "game_type_id",
        "team_id",
        *[x.alias(name) for x, name in zip(figures, EFFICIENCY_FIGURES)],
        *[(F.sum(x).over(game) - x).alias(f"opp_{name}") for x, name in zip(figures, EFFICIENCY_FIGURES)],
    )
    names = [f"{side}{name}" for side in ("", "opp_") for name in EFFICIENCY_FIGURES]
    totals = totals.groupBy("season", "game_type_id", "team_id").agg(F.count("*").alias("games"), *[F.sum(n).alias(n) for n in names])

    def possessions(side: str) -> Column:
        return F.col(f"{side}fga") + 0.44 * F.col(f"{side}fta") - F.col(f"{side}oreb") + F.col(f"{side}tov")

    def ratio(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    own, theirs = possessions(""), possessions("opp_")
    scored, allowed = ratio(100 * F.col("pts"), own), ratio(100 * F.col("opp_pts"), theirs)
    return totals.select(
        "season",
        "game_type_id",
        "team_id",
        "games",
        ratio(48 * (own + theirs) / 2, F.col("minutes_total") / 5).alias("pace"),
        scored.alias("off_rating"),
        allowed.alias("def_rating"),
        (scored - allowed).alias("net_rating"),
        ratio(F.col("fgm") + 0.5 * F.col("fg3m"), F.col("fga")).alias("efg_pct"),
        ratio(F.col("tov"), own).alias("tov_pct"),
        ratio(F.col("oreb"), F.col("oreb") + F.col("opp_dreb")).alias("oreb_pct"),
        ratio(F.col("ftm"), F.col("fga")).alias("ft_rate"),
    )


def top_scorers(season_averages: DataFrame, k: int = 10) -> DataFrame:
    """The `k` player seasons with the most points per game, ranked from 1."""
    ordered = season_averages.orderBy(F.col("ppg").desc_nulls_last(), "player_id", "season").limit(k)
    w = Window.orderBy(F.col("ppg").desc_nulls_last(), "player_id", "season")
    return ordered.select(F.row_number().over(w).alias("rank"), "player_id", "season", "full_name", "ppg", "gp")


def standings_by_win_pct(standings: DataFrame) -> DataFrame:
    """Standings with 100 * wins / (wins + losses) to one decimal, best first."""
    decided = F.col("wins") + F.col("losses")
    pct = F.when(decided > 0, round_half_up(F.lit(100.0) * F.col("wins") / decided, 1))
    return standings.select("team_id", "season", "wins", "losses", pct.alias("win_pct"), "team_name_team", "games_played").orderBy(
        F.col("win_pct").desc_nulls_last(), "team_id", "season"
    )


def recent_results(team_games: DataFrame, n: int = 5) -> DataFrame:
    """Each team's latest `n` final games from its own side, rank 1 newest."""
    final = team_games.where(F.col("status_code") == 3)
    ranked = top_n_per_group(final, ["team_id"], [F.col("game_datetime_est").desc_nulls_last(), F.col("game_id").desc()], n)
    result = F.when(F.col("pts") > F.col("opp_pts"), "W").when(F.col("pts") < F.col("opp_pts"), "L")
    return ranked.select(
        "team_id",
        F.col("rank").cast("int"),
        "game_id",
        F.col("opp_team_abbreviation").alias("opponent"),
        F.col("pts").alias("points_for"),
        F.col("opp_pts").alias("points_against"),
        result.alias("result"),
    )


# --- games -------------------------------------------------------------------


def game_outcomes(game_summary: DataFrame) -> DataFrame:
    """Winner, winning side, absolute margin and total points of games with both scores."""
    g = game_summary.where(F.col("home_points").isNotNull() & F.col("away_points").isNotNull())
    hp, ap = F.col("home_points").cast("int"), F.col("away_points").cast("int")
    return g.select(
        "game_id",
        F.when(hp > ap, F.col("home_team_id")).when(ap > hp, F.col("away_team_id")).alias("winner_team_id"),
        F.when(hp > ap, "home").when(ap > hp, "away").otherwise("tie").alias("winning_side"),
        F.abs(hp - ap).alias("margin"),
        (hp + ap).alias("total_points"),
    )


def decode_codes(games: DataFrame, game_types: DataFrame, status_codes: DataFrame) -> DataFrame:
    """Status and game type names for each game's codes; unknown codes give null."""
    j = games.join(F.broadcast(status_codes), "status_code", "left").join(F.broadcast(game_types), "game_type_id", "left")
    return j.select("game_id", "status_code", "status_name", "game_type_id", "game_type")


def search_games(
    game_summary: DataFrame,
    status_codes: DataFrame,
    home_team: str | None = None,
    away_team: str | None = None,
    game_date: str | None = None,
    k: int = 100,
) -> DataFrame:
    """The newest `k` games matching the optional filters, with status and a matchup label."""
    g = game_summary
    if home_team is not None:
        g = g.where(F.col("home_team_name") == home_team)
    if away_team is not None:
        g = g.where(F.col("away_team_name") == away_team)
    if game_date is not None:
        g = g.where(F.to_date("game_datetime_est") == F.to_date(F.lit(game_date)))
    g = g.join(F.broadcast(status_codes), "status_code", "left")
    matchup = F.concat(F.col("away_team_abbreviation"), F.lit(" @ "), F.col("home_team_abbreviation"))
    return g.select(
        "game_id", "game_datetime_est", matchup.alias("matchup"), "home_points", "away_points", "status_name"
    ).orderBy(F.col("game_datetime_est").desc_nulls_last(), F.col("game_id").desc()).limit(k)


def distinct_facets(game_summary: DataFrame, player_info: DataFrame) -> DataFrame:
    """Sorted distinct search facets: home and away team names, game dates and players."""
    none = F.lit(None).cast("bigint")
    home = game_summary.select(F.lit("home_team").alias("facet"), F.col("home_team_name").alias("value"), none.alias("player_id"))
    away = game_summary.select(F.lit("away_team").alias("facet"), F.col("away_team_name").alias("value"), none.alias("player_id"))
    dates = game_summary.select(
        F.lit("game_date").alias("facet"), F.date_format("game_datetime_est", "yyyy-MM-dd").alias("value"), none.alias("player_id")
    )
    people = player_info.select(F.lit("player").alias("facet"), F.col("full_name").alias("value"), "player_id")
    facets = home.unionByName(away).unionByName(dates).unionByName(people).where(F.col("value").isNotNull()).distinct()
    return facets.orderBy("facet", "value", F.col("player_id").asc_nulls_first())


# --- box scores ----------------------------------------------------------------


def _made_attempted(made: str, attempted: str) -> Column:
    return F.concat(F.col(made).cast("string"), F.lit("/"), F.col(attempted).cast("string"))


def box_score_report(
    player_boxscore: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    game_id: int | None = None,
    team_id: int | None = None,
    starters_only: bool = False,
) -> DataFrame:
    """Readable box score lines with names, made/attempted text and percentages.

    Ordered by game, team, starters first, minutes descending.
    """
    lines = player_boxscore
    if game_id is not None:
        lines = lines.where(F.col("game_id") == game_id)
    if team_id is not None:
        lines = lines.where(F.col("team_id") == team_id)
    if starters_only:
        lines = lines.where(F.col("starter_flag"))
    names = players.select("player_id", "first_name", "last_name")
    j = lines.join(names, "player_id", "inner").join(teams.select("team_id", "team_abbreviation"), "team_id", "inner")
    return j.select(
        "game_id",
        "team_id",
        "player_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("player_name"),
        F.col("starter_flag").alias("starter"),
        "minutes",
        "pts",
        "reb",
        "ast",
        _made_attempted("fgm", "fga").alias("fg"),
        percent_label("fgm", "fga").alias("fg_pct"),
        _made_attempted("fg3m", "fg3a").alias("fg3"),
        percent_label("fg3m", "fg3a").alias("fg3_pct"),
        _made_attempted("ftm", "fta").alias("ft"),
        percent_label("ftm", "fta").alias("ft_pct"),
        "stl",
        "blk",
        "tov",
        "fgm",
        "fga",
        "team_abbreviation",
    ).orderBy("game_id", "team_id", F.col("starter").desc(), F.col("minutes").desc_nulls_last(), "player_id")


def box_score_totals(player_boxscore: DataFrame, starters_only: bool = False) -> DataFrame:
    """Points, rebounds, assists and turnovers summed per game and team from player lines."""
    lines = player_boxscore.where(F.col("starter_flag")) if starters_only else player_boxscore
    return lines.groupBy("game_id", "team_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("pts", "reb", "ast", "tov")]
    )


# Statistics compared between the two sides of a game: (label, line column).
COMPARED_STATS = [
    ("Points", "pts"),
    ("Rebounds", "reb"),
    ("Assists", "ast"),
    ("Steals", "stl"),
    ("Blocks", "blk"),
    ("Turnovers", "tov"),
    ("Minutes", "minutes"),
]


def team_comparison(player_boxscore: DataFrame, games: DataFrame) -> DataFrame:
    """Per game and statistic: home and away totals from player lines, difference and leader.

    Only games with lines on both sides. Minutes round to 1 decimal per line
    and again after summing; the line minutes are summed as decimals so the
    total does not depend on the order of addition.
    """
    g = games.select("game_id", "home_team_id", "away_team_id")
    j = player_boxscore.join(g, "game_id", "inner")
    side = F.when(F.col("team_id") == F.col("home_team_id"), "home").when(F.col("team_id") == F.col("away_team_id"), "away")
    j = j.withColumn("_side", side).where(F.col("_side").isNotNull())

    def value(c: str) -> Column:
        if c == "minutes":
            return F.round(F.col(c), 1).cast("decimal(20,1)")
        return F.col(c).cast("bigint")

    aggs = []
    for _, c in COMPARED_STATS:
        for s in ("home", "away"):
            aggs.append(F.sum(F.when(F.col("_side") == s, value(c))).alias(f"{s}_{c}"))
    aggs += [F.count_if(F.col("_side") == "home").alias("_h"), F.count_if(F.col("_side") == "away").alias("_a")]
    per_game = j.groupBy("game_id").agg(*aggs).where((F.col("_h") > 0) & (F.col("_a") > 0))
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("statistic"),
                F.round(F.coalesce(F.col(f"home_{c}").cast("double"), F.lit(0.0)), 1 if c == "minutes" else 0).alias("home_total"),
                F.round(F.coalesce(F.col(f"away_{c}").cast("double"), F.lit(0.0)), 1 if c == "minutes" else 0).alias("away_total"),
                F.lit(c == "tov").alias("_lower_leads"),
            )
            for label, c in COMPARED_STATS
        ]
    )
    long = per_game.select("game_id", F.inline(rows))
    h, a = F.col("home_total"), F.col("away_total")
    better_home = F.when(F.col("_lower_leads"), h < a).otherwise(h > a)
    leader = F.when(h == a, "Tie").when(better_home, "Home").otherwise("Away")
    return long.select("game_id", "statistic", "home_total", "away_total", round_half_up(h - a, 1).alias("difference"), leader.alias("leader"))


def stat_leaders(report: DataFrame) -> DataFrame:
    """Flag each team's best line per game in each statistic (lowest for turnovers); ties all flagged.

    Minutes and percentages are compared at one decimal. Null values are
    never flagged.
    """
    w = Window.partitionBy("game_id", "team_id")
    compared = {
        "minutes": F.round(F.col("minutes"), 1),
        "pts": F.col("pts"),
        "reb": F.col("reb"),
        "ast": F.col("ast"),
        "stl": F.col("stl"),
        "blk": F.col("blk"),
        "fg_pct": F.round(F.col("fg_pct"), 1),
        "fg3_pct": F.round(F.col("fg3_pct"), 1),
        "ft_pct": F.round(F.col("ft_pct"), 1),
        "fgm": F.col("fgm"),
    }
    flags = [F.coalesce(v == F.max(v).over(w), F.lit(False)).alias(f"lead_{k}") for k, v in compared.items()]
    flags.append(F.coalesce(F.col("tov") == F.min("tov").over(w), F.lit(False)).alias("lead_tov"))
    out = report.select("game_id", "player_id", "team_id", *flags)
    return out.select(
        "game_id",
        "player_id",
        "team_id",
        "lead_minutes",
        "lead_pts",
        "lead_reb",
        "lead_ast",
        "lead_stl",
        "lead_blk",
        "lead_tov",
        "lead_fg_pct",
        "lead_fg3_pct",
        "lead_ft_pct",
        "lead_fgm",
    )


# --- players -----------------------------------------------------------------


def player_profiles(player_info: DataFrame) -> DataFrame:
    """Height as feet and inches, jersey label and draft label (or Undrafted) per player."""
    h = F.col("height_inches").cast("int")
    height = F.when(h.isNotNull(), F.concat(F.floor(h / 12).cast("string"), F.lit("' "), (h % 12).cast("string"), F.lit('"')))
    jersey = F.when(F.col("jersey_num").isNotNull(), F.concat(F.lit("#"), F.col("jersey_num").cast("string")))
    draft = F.when(
        F.col("draft_year").isNotNull(),
        F.concat(
            F.col("draft_year").cast("string"),
            F.lit(" Round "),
            F.coalesce(F.col("draft_round").cast("string"), F.lit("")),
            F.lit(", Pick "),
            F.coalesce(F.col("draft_number").cast("string"), F.lit("")),
        ),
    ).otherwise(F.lit("Undrafted"))
    return player_info.select("player_id", "full_name", height.alias("height_label"), jersey.alias("jersey_label"), draft.alias("draft_label"))


def player_game_log(player_boxscore: DataFrame, games: DataFrame, teams: DataFrame, n: int = 10) -> DataFrame:
    """Each player's latest `n` played games per team with opponent, result and date labels."""
    played = player_boxscore.where(F.col("played_flag"))
    g = games.select(
        "game_id",
        F.col("game_datetime_est").alias("_tip"),
        F.col("home_points").alias("_hp"),
        F.col("away_points").alias("_ap"),
    )
    j = played.join(g, "game_id", "inner")
    ranked = top_n_per_group(j, ["player_id", "team_id"], [F.col("_tip").desc_nulls_last(), F.col("game_id").desc()], n)
    opp = teams.select(F.col("team_id").alias("opponent_team_id"), F.col("team_abbreviation").alias("_opp_abbr"))
    ranked = ranked.join(opp, "opponent_team_id", "left")
    own = F.when(F.col("is_home"), F.col("_hp")).otherwise(F.col("_ap"))
    other = F.when(F.col("is_home"), F.col("_ap")).otherwise(F.col("_hp"))
    label = F.concat(F.when(F.col("is_home"), F.lit("vs ")).otherwise(F.lit("@ ")), F.col("_opp_abbr"))
    return ranked.select(
        "player_id",
        "team_id",
        "game_id",
        F.col("rank").cast("int"),
        label.alias("opponent_label"),
        F.when(own > other, "W").when(own < other, "L").alias("result"),
        F.date_format("_tip", "MM/dd").alias("date_label"),
        "minutes",
        "pts",
        "reb",
        "ast",
    )


def player_recent_form(game_log: DataFrame) -> DataFrame:
    """Game count and mean points, rebounds and assists over each player's game log."""
    return game_log.groupBy("player_id", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("pts").alias("pts_mean"),
        F.avg("reb").alias("reb_mean"),
        F.avg("ast").alias("ast_mean"),
    )


# Keywords of each action class, matched in the lower-cased event description.
ACTION_CLASSES = {
    "scoring": ["makes", "miss"],
    "assist": ["ast"],
    "rebound": ["rebound"],
    "steal": ["steal"],
    "block": ["block"],
}


def player_actions(
    events: DataFrame, player_info: DataFrame, games: DataFrame, action_class: str | None = None, first: int = 30, keep: int = 15
) -> DataFrame:
    """Each player's latest events naming them: first `first`, then an optional class, then `keep`.

    The three player roles are exploded into one equi-join key, so the
    "player1 or player2 or player3" condition is a plain join on player_id.
    """
    roles = events.select(
        "game_id",
        "event_num",
        "period",
        "pc_time",
        F.coalesce("home_description", "visitor_description", "neutral_description").alias("description"),
        F.explode(F.array_distinct(F.array_compact(F.array("player1_id", "player2_id", "player3_id")))).alias("player_id"),
    )
    names = player_info.where(F.col("full_name").isNotNull()).select("player_id", F.lower("full_name").alias("_name"))
    j = roles.join(names, "player_id", "inner").where(F.lower(F.col("description")).contains(F.col("_name")))
    j = j.join(games.select("game_id", F.col("game_datetime_est").alias("_tip")), "game_id", "left")
    order = [F.col("_tip").desc_nulls_last(), F.col("game_id").desc(), F.col("period").asc_nulls_last(), F.col("pc_time").desc(), F.col("event_num")]
    latest = top_n_per_group(j, ["player_id"], order, first).drop("rank")
    if action_class is not None:
        words = ACTION_CLASSES[action_class]
        low = F.lower(F.col("description"))
        cond = low.contains(words[0])
        for w in words[1:]:
            cond = cond | low.contains(w)
        latest = latest.where(cond)
    kept = top_n_per_group(latest, ["player_id"], order, keep)
    return kept.select("player_id", "game_id", "event_num", "period", "pc_time", "description")


def game_recap(events: DataFrame, period: int | None = None, scoring_only: bool = False, first: int = 100, keep: int = 20) -> DataFrame:
    """Each game's first `first` events by period and clock, then optional filters, then `keep`."""
    e = events.select(
        "game_id",
        "event_num",
        "period",
        "pc_time",
        F.coalesce("home_description", "visitor_description", "neutral_description").alias("description"),
        "home_score",
        "away_score",
    )
    order = [F.col("period").asc_nulls_last(), F.col("pc_time").desc(), F.col("event_num")]
    head = top_n_per_group(e, ["game_id"], order, first).drop("rank")
    if period is not None:
        head = head.where(F.col("period") == period)
    if scoring_only:
        low = F.lower(F.col("description"))
        head = head.where(
            F.col("home_score").isNotNull() & F.col("away_score").isNotNull() & (low.contains("makes") | low.contains("miss"))
        )
    kept = top_n_per_group(head, ["game_id"], order, keep)
    return kept.select("game_id", "event_num", "period", "pc_time", "description", "home_score", "away_score")


# Cross-checks stated over the raw feeds (DuckDB SQL).
# Player-line sums per game side of single-document games, for `box_score_totals`.
BOX_SCORE_TOTALS_SQL = """
WITH docs AS (SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id FROM box_scores),
one AS (SELECT * FROM docs WHERE game_id > 0
        AND game_id IN (SELECT game_id FROM docs WHERE game_id > 0 GROUP BY game_id HAVING count(*) = 1)),
lines AS (
  SELECT game_id, homeTeam_teamId AS team_id, unnest(homeTeam_players) AS p FROM one WHERE homeTeam_teamId IS NOT NULL
  UNION ALL
  SELECT game_id, awayTeam_teamId, unnest(awayTeam_players) FROM one WHERE awayTeam_teamId IS NOT NULL
)
SELECT game_id, team_id, sum(p.statistics.points)::BIGINT AS pts, sum(p.statistics.reboundsTotal)::BIGINT AS reb,
       sum(p.statistics.assists)::BIGINT AS ast, sum(p.statistics.turnovers)::BIGINT AS tov
FROM lines GROUP BY game_id, team_id
"""

# The focus team's schedule rows by exact tricode on either side, for `filter_team`.
FILTER_TEAM_SQL = """
SELECT gameId, homeTeam_teamTricode, awayTeam_teamTricode FROM schedule
WHERE homeTeam_teamTricode = 'HBL' OR awayTeam_teamTricode = 'HBL'
"""

# Outcomes of games with both scores after box-score backfill, for `game_outcomes`.
# A game keeps its last schedule listing in file order.
GAME_OUTCOMES_SQL = """
WITH sched AS (
  SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id, row_number() OVER () AS rn FROM schedule
), last AS (
  SELECT game_id, homeTeam_teamId AS home_team_id, awayTeam_teamId AS away_team_id,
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
), scored AS (
  SELECT l.game_id, home_team_id, away_team_id, coalesce(hs, bh)::INT AS hp, coalesce(aws, ba)::INT AS ap
  FROM last l LEFT JOIN box b USING (game_id)
)
SELECT game_id,
       CASE WHEN hp > ap THEN home_team_id WHEN ap > hp THEN away_team_id END AS winner_team_id,
       CASE WHEN hp > ap THEN 'home' WHEN ap > hp THEN 'away' ELSE 'tie' END AS winning_side,
       abs(hp - ap) AS margin, hp + ap AS total_points
FROM scored WHERE hp IS NOT NULL AND ap IS NOT NULL
"""

# Each team's five latest final games with opponent abbreviation and result,
# stated over the raw feeds, for `recent_results`. Team-game rows pair the two
# sides of single-document games; abbreviations take the first non-null
# sighting by source (home, away, roster), then row order.
RECENT_RESULTS_SQL = """
WITH sched AS (
  SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id, row_number() OVER () AS rn FROM schedule
), games AS (
  SELECT game_id, gameStatus AS status_code,
         TRY_CAST(regexp_replace(trim(gameDateTimeEst), 'Z$', '') AS TIMESTAMP) AS tip
  FROM sched WHERE game_id IS NOT NULL AND game_id <> 0
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY rn DESC) = 1
), docs AS (
  SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id FROM box_scores
), one AS (
  SELECT * FROM docs WHERE game_id > 0
    AND game_id IN (SELECT game_id FROM docs WHERE game_id > 0 GROUP BY game_id HAVING count(*) = 1)
), tt AS (
  SELECT game_id, homeTeam_teamId AS team_id, true AS is_home, homeTeam_statistics_points::SMALLINT AS pts
  FROM one WHERE homeTeam_teamId IS NOT NULL
  UNION ALL
  SELECT game_id, awayTeam_teamId, false, awayTeam_statistics_points::SMALLINT FROM one WHERE awayTeam_teamId IS NOT NULL
), tg AS (
  SELECT tt.*, g.status_code, g.tip, count(*) OVER (PARTITION BY tt.game_id) AS n FROM tt JOIN games g USING (game_id)
), paired AS (
  SELECT a.game_id, a.team_id, a.status_code, a.tip, a.pts,
         CASE WHEN a.n = 2 THEN b.team_id END AS opp_team_id, CASE WHEN a.n = 2 THEN b.pts END AS opp_pts
  FROM tg a LEFT JOIN tg b ON a.game_id = b.game_id AND a.is_home <> b.is_home AND a.n = 2
), sightings AS (
  SELECT homeTeam_teamId AS team_id, 0 AS src, rn, homeTeam_teamTricode AS abbr FROM sched
  UNION ALL SELECT awayTeam_teamId, 1, rn, awayTeam_teamTricode FROM sched
  UNION ALL SELECT TEAM_ID, 2, row_number() OVER (), TEAM_ABBREVIATION FROM rosters
), names AS (
  SELECT team_id, coalesce(arg_min(abbr, src * 1000000000 + rn) FILTER (WHERE abbr IS NOT NULL), '') AS abbr
  FROM sightings WHERE team_id IS NOT NULL AND team_id <> 0 GROUP BY team_id
  UNION ALL SELECT 0, 'FA'
), ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY p.team_id ORDER BY p.tip DESC NULLS LAST, p.game_id DESC) AS rank
  FROM paired p WHERE p.status_code = 3
)
SELECT r.team_id, r.rank::INTEGER AS rank, r.game_id, n.abbr AS opponent, r.pts AS points_for, r.opp_pts AS points_against,
       CASE WHEN r.pts > r.opp_pts THEN 'W' WHEN r.pts < r.opp_pts THEN 'L' END AS result
FROM ranked r LEFT JOIN names n ON n.team_id = r.opp_team_id
WHERE r.rank <= 5
"""

# Home and away totals of player lines per game and statistic, stated over the
# raw feeds, for `team_comparison`. Line minutes are read from the duration
# text and rounded to one decimal as decimals.
TEAM_COMPARISON_SQL = """
WITH sched AS (
  SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id, row_number() OVER () AS rn FROM schedule
), games AS (
  SELECT game_id, homeTeam_teamId AS home_team_id, awayTeam_teamId AS away_team_id
  FROM sched WHERE game_id IS NOT NULL AND game_id <> 0
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY rn DESC) = 1
), docs AS (
  SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id FROM box_scores
), one AS (
  SELECT * FROM docs WHERE game_id > 0
    AND game_id IN (SELECT game_id FROM docs WHERE game_id > 0 GROUP BY game_id HAVING count(*) = 1)
), lines AS (
  SELECT game_id, homeTeam_teamId AS team_id, unnest(homeTeam_players) AS p FROM one WHERE homeTeam_teamId IS NOT NULL
  UNION ALL
  SELECT game_id, awayTeam_teamId, unnest(awayTeam_players) FROM one WHERE awayTeam_teamId IS NOT NULL
), sided AS (
  SELECT l.game_id,
         CASE WHEN l.team_id = g.home_team_id THEN 'home' WHEN l.team_id = g.away_team_id THEN 'away' END AS side,
         p.statistics.points AS pts, p.statistics.reboundsTotal AS reb, p.statistics.assists AS ast,
         p.statistics.steals AS stl, p.statistics.blocks AS blk, p.statistics.turnovers AS tov,
         round(CAST(CASE WHEN starts_with(p.statistics.minutes, 'PT') THEN
           coalesce(TRY_CAST(regexp_extract(p.statistics.minutes, '^PT(?:(\\d+)H)?(?:(\\d+)M)?(?:(\\d+(?:\\.\\d+)?)S)?', 1) AS DOUBLE), 0) * 60
           + coalesce(TRY_CAST(regexp_extract(p.statistics.minutes, '^PT(?:(\\d+)H)?(?:(\\d+)M)?(?:(\\d+(?:\\.\\d+)?)S)?', 2) AS DOUBLE), 0)
           + coalesce(TRY_CAST(regexp_extract(p.statistics.minutes, '^PT(?:(\\d+)H)?(?:(\\d+)M)?(?:(\\d+(?:\\.\\d+)?)S)?', 3) AS DOUBLE), 0) / 60
         END AS DECIMAL(18, 6)), 1) AS minutes
  FROM lines l JOIN games g USING (game_id)
), per AS (
  SELECT game_id, side, coalesce(sum(pts), 0) AS pts, coalesce(sum(reb), 0) AS reb, coalesce(sum(ast), 0) AS ast,
         coalesce(sum(stl), 0) AS stl, coalesce(sum(blk), 0) AS blk, coalesce(sum(tov), 0) AS tov,
         coalesce(sum(minutes), 0) AS minutes
  FROM sided WHERE side IS NOT NULL GROUP BY game_id, side
), totals AS (
  SELECT h.game_id, s.statistic,
         CAST(CASE s.statistic WHEN 'Points' THEN h.pts WHEN 'Rebounds' THEN h.reb WHEN 'Assists' THEN h.ast
              WHEN 'Steals' THEN h.stl WHEN 'Blocks' THEN h.blk WHEN 'Turnovers' THEN h.tov ELSE h.minutes END AS DOUBLE) AS home_total,
         CAST(CASE s.statistic WHEN 'Points' THEN a.pts WHEN 'Rebounds' THEN a.reb WHEN 'Assists' THEN a.ast
              WHEN 'Steals' THEN a.stl WHEN 'Blocks' THEN a.blk WHEN 'Turnovers' THEN a.tov ELSE a.minutes END AS DOUBLE) AS away_total
  FROM per h JOIN per a ON h.game_id = a.game_id AND h.side = 'home' AND a.side = 'away'
  CROSS JOIN (SELECT unnest(['Points', 'Rebounds', 'Assists', 'Steals', 'Blocks', 'Turnovers', 'Minutes']) AS statistic) s
)
SELECT game_id, statistic, home_total, away_total, round(home_total - away_total, 1) AS difference,
       CASE WHEN home_total = away_total THEN 'Tie'
            WHEN (statistic = 'Turnovers' AND home_total < away_total) OR (statistic <> 'Turnovers' AND home_total > away_total)
              THEN 'Home' ELSE 'Away' END AS leader
FROM totals
"""

# Home, away and total games and roster size per team, for `team_counts`.
# Games keep their last schedule listing; players their last roster listing.
TEAM_COUNTS_SQL = """
WITH sched AS (
  SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id, row_number() OVER () AS rn FROM schedule
), games AS (
  SELECT game_id, homeTeam_teamId AS home_team_id, awayTeam_teamId AS away_team_id
  FROM sched WHERE game_id IS NOT NULL AND game_id <> 0
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY rn DESC) = 1
), players AS (
  SELECT playerId, teamId FROM (SELECT *, row_number() OVER () AS rn FROM rosters)
  QUALIFY row_number() OVER (PARTITION BY playerId ORDER BY rn DESC) = 1
), teams AS (
  SELECT DISTINCT team_id FROM (
    SELECT homeTeam_teamId AS team_id FROM schedule UNION ALL SELECT awayTeam_teamId FROM schedule
    UNION ALL SELECT TEAM_ID FROM rosters) WHERE team_id IS NOT NULL AND team_id <> 0
  UNION SELECT 0
)
SELECT t.team_id,
       (SELECT count(*) FROM games g WHERE g.home_team_id = t.team_id) AS home_games,
       (SELECT count(*) FROM games g WHERE g.away_team_id = t.team_id) AS away_games,
       (SELECT count(*) FROM games g WHERE g.home_team_id = t.team_id)
         + (SELECT count(*) FROM games g WHERE g.away_team_id = t.team_id) AS total_games,
       (SELECT count(*) FROM players p WHERE p.teamId = t.team_id) AS roster_size
FROM teams t
"""

# Playoff team-game rows (game type 3), for `games_by_type`.
GAMES_BY_TYPE_SQL = "SELECT * FROM (" + GOLD_TEAM_GAMES_SQL + ") WHERE game_type_id = 3"

# The focus team's team-game rows on both sides, for `team_games`.
TEAM_GAMES_SQL = (
    "SELECT game_id, team_id, is_home, pts, opp_pts FROM (" + GOLD_TEAM_GAMES_SQL + ") WHERE team_abbreviation = 'HBL'"
)

# Regular-season standings with winning percentage to one decimal, for `standings_by_win_pct`.
STANDINGS_BY_WIN_PCT_SQL = (
    "SELECT team_id, season, wins, losses,"
    " CASE WHEN wins + losses > 0 THEN round(100.0 * wins / (wins + losses), 1) END AS win_pct FROM ("
    + TEAM_STANDINGS_SQL
    + ")"
)

# The 100 newest games with status names and matchup labels, for `search_games`.
SEARCH_GAMES_SQL = (
    "SELECT game_id, game_datetime_est, away_team_abbreviation || ' @ ' || home_team_abbreviation AS matchup,"
    " home_points, away_points, s.status_name FROM (" + GOLD_GAME_SUMMARY_SQL + ") g"
    " LEFT JOIN (SELECT unnest([1, 2, 3, 4, 5]) AS code,"
    " unnest(['Scheduled', 'In Progress', 'Final', 'Postponed', 'Cancelled']) AS status_name) s ON s.code = g.status_code"
    " ORDER BY game_datetime_est DESC NULLS LAST, game_id DESC LIMIT 100"
)

# Status and game type names of every game's codes, for `decode_codes`.
DECODE_CODES_SQL = (
    "SELECT game_id, status_code, s.status_name, game_type_id, t.game_type FROM (" + GOLD_GAME_SUMMARY_SQL + ") g"
    " LEFT JOIN (SELECT unnest([1, 2, 3, 4, 5]) AS code,"
    " unnest(['Scheduled', 'In Progress', 'Final', 'Postponed', 'Cancelled']) AS status_name) s ON s.code = g.status_code"
    " LEFT JOIN (SELECT unnest([0, 1, 2, 3]) AS code,"
    " unnest(['Pre Season', 'Regular Season', 'All-Star', 'Playoffs']) AS game_type) t ON t.code = g.game_type_id"
)

# Each player's ten latest played games per team with labels, stated over the
# raw feeds, for `player_game_log`. Results compare the game's backfilled
# scores from the player's side.
PLAYER_GAME_LOG_SQL = (
    "WITH sg AS (" + SILVER_GAMES_SQL + "), teams AS (" + DIM_TEAMS_SQL + ")"
    + """
, docs AS (
  SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id FROM box_scores
), one AS (
  SELECT * FROM docs WHERE game_id > 0
    AND game_id IN (SELECT game_id FROM docs WHERE game_id > 0 GROUP BY game_id HAVING count(*) = 1)
), lines AS (
  SELECT game_id, homeTeam_teamId AS team_id, unnest(homeTeam_players) AS p FROM one WHERE homeTeam_teamId IS NOT NULL
  UNION ALL
  SELECT game_id, awayTeam_teamId, unnest(awayTeam_players) FROM one WHERE awayTeam_teamId IS NOT NULL
), played AS (
  SELECT game_id, p.personId AS player_id, team_id,
         CASE WHEN starts_with(p.statistics.minutes, 'PT') THEN
           coalesce(TRY_CAST(regexp_extract(p.statistics.minutes, '^PT(?:(\\d+)H)?(?:(\\d+)M)?(?:(\\d+(?:\\.\\d+)?)S)?', 1) AS DOUBLE), 0) * 60
           + coalesce(TRY_CAST(regexp_extract(p.statistics.minutes, '^PT(?:(\\d+)H)?(?:(\\d+)M)?(?:(\\d+(?:\\.\\d+)?)S)?', 2) AS DOUBLE), 0)
           + coalesce(TRY_CAST(regexp_extract(p.statistics.minutes, '^PT(?:(\\d+)H)?(?:(\\d+)M)?(?:(\\d+(?:\\.\\d+)?)S)?', 3) AS DOUBLE), 0) / 60
         END AS minutes,
         p.statistics.points::SMALLINT AS pts, p.statistics.reboundsTotal::SMALLINT AS reb, p.statistics.assists::SMALLINT AS ast
  FROM lines WHERE p.played = '1'
), joined AS (
  SELECT pl.*, sg.game_datetime_est AS tip, coalesce(pl.team_id = sg.home_team_id, false) AS is_home,
         sg.home_team_id, sg.away_team_id, sg.home_points AS hp, sg.away_points AS ap
  FROM played pl JOIN sg USING (game_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id, team_id ORDER BY tip DESC NULLS LAST, game_id DESC) AS rank FROM joined
)
SELECT r.player_id, r.team_id, r.game_id, r.rank::INTEGER AS rank,
       (CASE WHEN r.is_home THEN 'vs ' ELSE '@ ' END) || t.team_abbreviation AS opponent_label,
       CASE WHEN (CASE WHEN r.is_home THEN r.hp ELSE r.ap END) > (CASE WHEN r.is_home THEN r.ap ELSE r.hp END) THEN 'W'
            WHEN (CASE WHEN r.is_home THEN r.hp ELSE r.ap END) < (CASE WHEN r.is_home THEN r.ap ELSE r.hp END) THEN 'L' END AS result,
       strftime(r.tip, '%m/%d') AS date_label, r.minutes, r.pts, r.reb, r.ast
FROM ranked r LEFT JOIN teams t ON t.team_id = CASE WHEN r.is_home THEN r.away_team_id ELSE r.home_team_id END
WHERE r.rank <= 10
"""
)

# Game count and unrounded means over each player's game log, for `player_recent_form`.
PLAYER_RECENT_FORM_SQL = (
    "SELECT player_id, team_id, count(*) AS games, avg(pts) AS pts_mean, avg(reb) AS reb_mean, avg(ast) AS ast_mean FROM ("
    + PLAYER_GAME_LOG_SQL
    + ") GROUP BY player_id, team_id"
)

# Readable box-score lines of single-document games for players on the roster
# and known teams, stated over the raw feeds, for `box_score_report`.
BOX_SCORE_REPORT_SQL = (
    "WITH teams AS (" + DIM_TEAMS_SQL + ")"
    + """
, players AS (
  SELECT playerId AS player_id, firstName AS first_name, lastName AS last_name
  FROM (SELECT *, row_number() OVER () AS rn FROM rosters)
  QUALIFY row_number() OVER (PARTITION BY playerId ORDER BY rn DESC) = 1
), docs AS (
  SELECT *, TRY_CAST(trim(gameId) AS BIGINT) AS game_id FROM box_scores
), one AS (
  SELECT * FROM docs WHERE game_id > 0
    AND game_id IN (SELECT game_id FROM docs WHERE game_id > 0 GROUP BY game_id HAVING count(*) = 1)
), lines AS (
  SELECT game_id, homeTeam_teamId AS team_id, unnest(homeTeam_players) AS p FROM one WHERE homeTeam_teamId IS NOT NULL
  UNION ALL
  SELECT game_id, awayTeam_teamId, unnest(awayTeam_players) FROM one WHERE awayTeam_teamId IS NOT NULL
), typed AS (
  SELECT game_id, team_id, p.personId AS player_id, p.starter = '1' AS starter,
         CASE WHEN starts_with(p.statistics.minutes, 'PT') THEN
           coalesce(TRY_CAST(regexp_extract(p.statistics.minutes, '^PT(?:(\\d+)H)?(?:(\\d+)M)?(?:(\\d+(?:\\.\\d+)?)S)?', 1) AS DOUBLE), 0) * 60
           + coalesce(TRY_CAST(regexp_extract(p.statistics.minutes, '^PT(?:(\\d+)H)?(?:(\\d+)M)?(?:(\\d+(?:\\.\\d+)?)S)?', 2) AS DOUBLE), 0)
           + coalesce(TRY_CAST(regexp_extract(p.statistics.minutes, '^PT(?:(\\d+)H)?(?:(\\d+)M)?(?:(\\d+(?:\\.\\d+)?)S)?', 3) AS DOUBLE), 0) / 60
         END AS minutes,
         p.statistics.points::SMALLINT AS pts, p.statistics.reboundsTotal::SMALLINT AS reb, p.statistics.assists::SMALLINT AS ast,
         p.statistics.fieldGoalsMade::SMALLINT AS fgm, p.statistics.fieldGoalsAttempted::SMALLINT AS fga,
         p.statistics.threePointersMade::SMALLINT AS fg3m, p.statistics.threePointersAttempted::SMALLINT AS fg3a,
         p.statistics.freeThrowsMade::SMALLINT AS ftm, p.statistics.freeThrowsAttempted::SMALLINT AS fta
  FROM lines
)
SELECT l.game_id, l.team_id, l.player_id, pl.first_name || ' ' || pl.last_name AS player_name, l.starter, l.minutes,
       l.pts, l.reb, l.ast,
       l.fgm || '/' || l.fga AS fg, CASE WHEN l.fga > 0 THEN round(100.0 * l.fgm / l.fga, 1) ELSE 0.0 END AS fg_pct,
       l.fg3m || '/' || l.fg3a AS fg3, CASE WHEN l.fg3a > 0 THEN round(100.0 * l.fg3m / l.fg3a, 1) ELSE 0.0 END AS fg3_pct,
       l.ftm || '/' || l.fta AS ft, CASE WHEN l.fta > 0 THEN round(100.0 * l.ftm / l.fta, 1) ELSE 0.0 END AS ft_pct
FROM typed l JOIN players pl USING (player_id) JOIN teams t ON t.team_id = l.team_id
"""
)
