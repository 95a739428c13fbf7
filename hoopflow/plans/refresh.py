"""Incremental refresh: built tables follow the feeds batch by batch.

A batch of feed rows is stored first. The tables then take in what it changed: the games it names are
built anew from all their stored rows and replace their old rows. Stored rows and tables are both
partitioned by the part of a game id that holds game type and season, so a batch reads and writes only the
seasons it touches. Only what a batch changes for all games costs more: rosters change positions, and a
new event label moves the ids of others, so these rebuild the table concerned.

After each batch, every table equals the one built at once from all rows received so far. Each step
replaces whole partitions, so a batch taken in again, as after a stop, gives the same tables.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.functions import whole_number
from hoopflow.operators.dictionary import held_in_plan
from hoopflow.operators.ordering import FILE_ORDER
from hoopflow.plans import dimensions as dims
from hoopflow.plans import gold
from hoopflow.plans.layers import Layers, LayersFromTables
from hoopflow.session import output_dir

GAME_FEEDS = ("schedule", "box_scores", "play_events")

# The tables kept current and their keys.
KEYS = {
    "games": ["game_id"],
    "gameteamtotals": ["game_id", "team_id", "is_home"],
    "playerboxscore": ["game_id", "team_id", "player_id"],
    "pbp": ["game_id", "event_num"],
    "gold_player_averages": ["player_id", "season"],
}


# Parts that one task writes side by side; a task that meets more of them sorts its remaining rows by part.
OPEN_PARTS = 64
# An open file holds a page and a dictionary for each column, so these are kept small.
SMALL_PAGES = {"parquet.page.size": 65_536, "parquet.dictionary.page.size": 65_536}


def game_group(game_id: Column) -> Column:
    """The digits of a game id before its last eight: game type and season."""
    return F.coalesce(F.floor(game_id / 100_000_000), F.lit(0)).cast("int")


def _staged(rows: DataFrame) -> DataFrame:
    path = output_dir(rows.sparkSession, "staging", uuid.uuid4().hex)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _write_parts(rows: DataFrame, path: str, replaced: str, side_by_side: bool = True) -> None:
    """Write rows to one folder per `game_group`, replacing all folders ("static") or those with new rows ("dynamic").

    With `side_by_side`, a task keeps a file open per part and needn't hold all its rows to sort them by part first.
    That suits flat rows; open files of documents with very many columns take more memory than the sort.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", replaced).partitionBy("game_group")
    if not side_by_side:
        writer.parquet(path)
        return
    conf, open_files = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(open_files)
    conf.set(open_files, OPEN_PARTS)
    try:
        writer.options(**SMALL_PAGES).parquet(path)
    finally:
        conf.set(open_files, before)


def store_batch(feeds: dict[str, DataFrame], batch: int, folder: str) -> None:
    """Keep the raw rows of a batch, replacing those of an earlier try of the same batch."""
    for name, rows in feeds.items():
        if FILE_ORDER in rows.columns:
            place = F.struct(F.lit(batch).alias("batch"), F.col(FILE_ORDER)["file"].alias("file"), F.col(FILE_ORDER)["row"].alias("row"))
            rows = rows.withColumn(FILE_ORDER, place)
        group = game_group(whole_number("gameId")) if name in GAME_FEEDS else F.lit(0)
        path = os.path.join(folder, "received", name, f"batch={batch}")
        _write_parts(rows.withColumn("game_group", group), path, "static", side_by_side=name != "box_scores")


def _merge(path: str, keys: list[str], fresh: DataFrame, affected: DataFrame | None, group: Column) -> tuple[int, ...]:
    """Replace the rows of the affected keys in the table at `path` by `fresh` ones.

    `affected` has one column, the first key; None stands for all rows. `group` gives a row's partition.
    Returns the numbers of rows before, inserted, updated, deleted and after.
    """
    spark = fresh.sparkSession
    fresh = fresh.withColumn("game_group", group)
    table = _stored(spark, path)
    if table is None:
        # Nothing to compare with or to keep.
        _write_parts(fresh, path, "static")
        written = _stored(spark, path)
        inserted = 0 if written is None else written.count()
        return 0, inserted, 0, 0, inserted
    fresh = _staged(fresh)
    old = table.select(*fresh.columns)
    before = old.count()
    if affected is None:
        stale, kept = old, old.limit(0)
    else:
        stale, kept = (old.join(affected, keys[0], how) for how in ("left_semi", "left_anti"))
    others = [c for c in fresh.columns if c not in keys]
    sides = [
        rows.select(*[F.col(k).alias(f"{side}_{k}") for k in keys], F.struct(*others).alias(side))
        for side, rows in (("old", stale), ("new", fresh))
    ]
    same = reduce(Column.__and__, [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in keys])
    changes = sides[0].join(sides[1], same, "full").agg(
        F.count_if(F.col("old").isNull()),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))),
        F.count_if(F.col("new").isNull()),
    )
    inserted, updated, deleted = changes.first()
    if inserted or updated or deleted:
        # At most one row per game type and season.
        touched = {r[0] for r in stale.select("game_group").union(fresh.select("game_group")).distinct().collect()}
        merged = _staged(kept.where(F.col("game_group").isin(*touched)).unionByName(fresh))
        _write_parts(merged, path, "dynamic")
        for group_id in touched - {r[0] for r in merged.select("game_group").distinct().collect()}:
            merged.limit(0).drop("game_group").write.mode("overwrite").parquet(os.path.join(path, f"game_group={group_id}"))
    return before, inserted, updated, deleted, before + inserted - deleted


def take_in_batch(spark: SparkSession, feeds: dict[str, DataFrame], batch: int, folder: str) -> DataFrame:
    """Bring the tables below `folder` up to date with a batch of feed rows; report what it changed.

    `feeds` holds the rows of each feed that the batch brings, with their file order where rows can repeat;
    the first batch brings all four. Batches are numbered in order of arrival, and rows of a later one count
    as later in file order. Returns, per table: table_name, rows_before, inserted, updated, deleted, rows_after.
    """
    store_batch(feeds, batch, folder)
    # Spark infers numbers for both partition columns.
    received = {name: spark.read.parquet(os.path.join(folder, "received", name)) for name in (*GAME_FEEDS, "rosters")}
    tables = {name: os.path.join(folder, "tables", name) for name in (*KEYS, "event_types", "event_actions")}
    everything = LayersFromTables(Layers(spark, folder), received)

    named = [feeds[name].select(whole_number("gameId").alias("game_id")) for name in GAME_FEEDS if name in feeds]
    games = _staged(reduce(DataFrame.unionByName, named, spark.range(0).select(F.col("id").alias("game_id"))).distinct())

    # A new arena row can change the id under which other games find their arena.
    def lowest(schedule: DataFrame, name: str) -> DataFrame:
        return dims.dim_venues(schedule).groupBy(F.col("venue_name").alias("arenaName")).agg(F.min("venue_id").alias(name))

    earlier = received["schedule"].where(F.col("batch") != batch)
    arenas = lowest(received["schedule"], "now").join(lowest(earlier, "then"), "arenaName", "left").where("not (now <=> then)")
    moved = received["schedule"].join(arenas, "arenaName", "left_semi").select(whole_number("gameId").alias("game_id"))
    replaced = _staged(games.unionByName(moved).distinct())

    # Labels seen before are in the stored dictionaries, so only the batch is searched for new ones.
    def grown(name: str, label: str, raw: str, build) -> tuple[DataFrame, bool]:
        known = _stored(spark, tables[name])
        events = feeds["play_events"].select(raw) if "play_events" in feeds else received["play_events"].select(raw).limit(0)
        labels = events if known is None else events.unionByName(known.select(F.col(label).alias(raw)))
        new = held_in_plan(build(spark, labels))
        return new, known is None or new.count() != known.count()

    types, new_types = grown("event_types", "event_msg_type", "actionType", dims.dim_event_types)
    actions, new_actions = grown("event_actions", "event_action_type", "subType", dims.dim_event_actions)

    def built(affected: DataFrame | None) -> Layers:
        """Layers over the stored rows of the affected games alone."""
        own = {"event_types": types, "event_actions": actions, "positions": everything.positions, "venues": everything.venues}
        if affected is None:
            return LayersFromTables(everything, received | own)
        groups = [r[0] for r in affected.select(game_group(F.col("game_id"))).distinct().collect()]
        for name in GAME_FEEDS:
            rows = received[name].where(F.col("game_group").isin(groups))
            own[name] = rows.join(affected, whole_number(rows["gameId"]) == affected["game_id"], "left_semi")
        return LayersFromTables(everything, received | own)

    by_game = game_group(F.col("game_id"))
    for_lines = None if "rosters" in feeds else games
    for_events = None if new_types or new_actions else games
    lines = built(for_lines).playerboxscore
    if for_lines is not None:
        former = _stored(spark, tables["playerboxscore"]).join(games, "game_id", "left_semi")
        players = _staged(former.select("player_id").union(lines.select("player_id")).distinct())

    changes = {
        "games": _merge(tables["games"], KEYS["games"], built(replaced).games, replaced, by_game),
        "gameteamtotals": _merge(
            tables["gameteamtotals"], KEYS["gameteamtotals"], built(games).gameteamtotals, games, by_game
        ),
        "playerboxscore": _merge(tables["playerboxscore"], KEYS["playerboxscore"], lines, for_lines, by_game),
        "pbp": _merge(tables["pbp"], KEYS["pbp"], built(for_events).pbp, for_events, by_game),
    }
    # Stored last: a stop before this point leaves the labels new, and the events are encoded again.
    for name, labels in (("event_types", types), ("event_actions", actions)):
        labels.write.mode("overwrite").parquet(tables[name])

    seasons = spark.read.parquet(tables["games"]).select("game_id", "season")
    lines = spark.read.parquet(tables["playerboxscore"]).join(seasons, "game_id", "left")
    of_players = lines if for_lines is None else lines.join(players, "player_id", "left_semi")
    averages = gold.player_season_averages(of_players)
    changes["gold_player_averages"] = _merge(
        tables["gold_player_averages"],
        KEYS["gold_player_averages"],
        averages,
        None if for_lines is None else players,
        F.col("season").cast("int"),
    )
    schema = "table_name string, rows_before bigint, inserted bigint, updated bigint, deleted bigint, rows_after bigint"
    return spark.createDataFrame([(name, *counts) for name, counts in changes.items()], schema)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the tables as it stands, without its partition column."""
    return spark.read.parquet(os.path.join(folder, "tables", name)).drop("game_group")
