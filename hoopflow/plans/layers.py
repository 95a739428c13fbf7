"""The silver and gold layers of one feed folder, built lazily.

`Layers` holds the raw feeds and every table derived from them as lazy
DataFrames. Only the small dictionaries of labels are read at once, when first used. Several tables share
inputs (the dimensions feed most facts), and Spark reuses identical
exchanges within a plan, so building through one `Layers` object costs no
repeated planning work.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hoopflow.operators.dictionary import held_in_plan
from hoopflow.plans import dimensions as dims
from hoopflow.plans import gold, silver
from hoopflow.sources.feeds import read_feed

SILVER_TABLES = (
    "venues",
    "teams",
    "draftpicks",
    "positions",
    "countries",
    "affiliationtypes",
    "event_types",
    "event_actions",
    "gametypes",
    "dnp_reasons",
    "status_codes",
    "players",
    "games",
    "gameteamtotals",
    "playerboxscore",
    "pbp",
)

GOLD_TABLES = ("gold_games", "gold_game_summary", "gold_player_info", "gold_player_boxscore", "gold_player_averages")


class Layers:
    """Raw feeds of `feed_dir` and the silver and gold tables built from them."""

    def __init__(self, spark: SparkSession, feed_dir: str, season: int = silver.DEFAULT_SEASON):
        self.spark = spark
        self.feed_dir = feed_dir
        self.season = season

    # raw feeds, each with its rows' place in the source files
    @cached_property
    def schedule(self) -> DataFrame:
        return read_feed(self.spark, self.feed_dir, "schedule", file_order=True)

    @cached_property
    def rosters(self) -> DataFrame:
        return read_feed(self.spark, self.feed_dir, "rosters", file_order=True)

    @cached_property
    def box_scores(self) -> DataFrame:
        return read_feed(self.spark, self.feed_dir, "box_scores")

    @cached_property
    def play_events(self) -> DataFrame:
        return read_feed(self.spark, self.feed_dir, "play_events", file_order=True)

    # dimensions and code tables
    @cached_property
    def venues(self) -> DataFrame:
        return dims.dim_venues(self.schedule)

    @cached_property
    def teams(self) -> DataFrame:
        return dims.dim_teams(self.spark, self.schedule, self.rosters)

    @cached_property
    def draftpicks(self) -> DataFrame:
        return dims.dim_draft_picks(self.rosters)

    @cached_property
    def positions(self) -> DataFrame:
        return held_in_plan(dims.dim_positions(self.spark, self.rosters))

    @cached_property
    def countries(self) -> DataFrame:
        return held_in_plan(dims.dim_countries(self.rosters))

    @cached_property
    def affiliationtypes(self) -> DataFrame:
        return held_in_plan(dims.dim_affiliations(self.spark, self.rosters))

    @cached_property
    def event_types(self) -> DataFrame:
        return held_in_plan(dims.dim_event_types(self.spark, self.play_events))

    @cached_property
    def event_actions(self) -> DataFrame:
        return held_in_plan(dims.dim_event_actions(self.spark, self.play_events))

    @cached_property
    def gametypes(self) -> DataFrame:
        return dims.game_types(self.spark)

    @cached_property
    def dnp_reasons(self) -> DataFrame:
        return dims.dnp_reasons(self.spark)

    @cached_property
    def status_codes(self) -> DataFrame:
        return dims.status_codes(self.spark)

    # silver facts and entities
    @cached_property
    def players(self) -> DataFrame:
        return silver.silver_players(
            self.rosters, self.positions, self.countries, self.affiliationtypes, self.draftpicks, self.season
        )

    @cached_property
    def games(self) -> DataFrame:
        return silver.silver_games(self.schedule, self.box_scores, self.venues, self.gameteamtotals)

    @cached_property
    def gameteamtotals(self) -> DataFrame:
        return silver.silver_team_totals(self.box_scores)

    @cached_property
    def playerboxscore(self) -> DataFrame:
        return silver.silver_player_boxscore(
            self.box_scores, self.positions, silver.roster_positions(self.rosters, self.positions)
        )

    @cached_property
    def pbp(self) -> DataFrame:
        return silver.silver_play_by_play(self.play_events, self.event_types, self.event_actions)

    @cached_property
    def pbp_few_columns(self) -> DataFrame:
        """The rows of `pbp`, for jobs that use only some of its columns."""
        return silver.silver_play_by_play(self.play_events, self.event_types, self.event_actions, few_columns=True)

    # gold
    @cached_property
    def gold_games(self) -> DataFrame:
        return gold.gold_team_games(self.games, self.gameteamtotals, self.teams)

    @cached_property
    def gold_game_summary(self) -> DataFrame:
        return gold.gold_game_summary(self.games, self.teams)

    @cached_property
    def gold_player_info(self) -> DataFrame:
        return gold.gold_player_info(self.players, self.teams, self.positions, self.countries, self.draftpicks)

    @cached_property
    def gold_player_boxscore(self) -> DataFrame:
        return gold.gold_player_boxscore(self.playerboxscore, self.games, self.teams, self.positions)

    @cached_property
    def gold_player_averages(self) -> DataFrame:
        return gold.player_season_averages(self.gold_player_boxscore)

    def silver_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SILVER_TABLES}

    def gold_tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in GOLD_TABLES}


class LayersFromTables(Layers):
    """Layers of which some tables are given and take the place of those built from the feeds."""

    def __init__(self, layers: Layers, tables: dict[str, DataFrame]):
        super().__init__(layers.spark, layers.feed_dir, layers.season)
        self.__dict__.update(tables)


class StoredLayers(Layers):
    """Layers whose silver tables are read back from a written silver folder.

    Used once the silver layer is on shared storage: gold builds from the
    written tables, which cuts the lineage back to the raw feeds.
    """

    def __init__(self, spark: SparkSession, feed_dir: str, silver_dir: str, season: int = silver.DEFAULT_SEASON):
        super().__init__(spark, feed_dir, season)
        self.silver_dir = silver_dir
        for name in SILVER_TABLES:
            self.__dict__[name] = spark.read.parquet(f"{silver_dir}/{name}")
