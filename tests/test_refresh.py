"""Incremental refresh against a full build, on batches that change, add and remove rows."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hoopflow.functions import whole_number
from hoopflow.operators.ordering import FILE_ORDER
from hoopflow.plans.layers import Layers, LayersFromTables
from hoopflow.plans.refresh import GAME_FEEDS, KEYS, read_table, store_batch, take_in_batch
from hoopflow.sources.feeds import read_feed
from tests.oracle import data_dir


def test_tables_follow_batches_as_a_full_build_would(spark, tmp_path):
    feeds = {name: read_feed(spark, data_dir("odd"), name, file_order=True) for name in (*GAME_FEEDS, "rosters")}
    late = F.coalesce(whole_number("gameId") % 3 == 0, F.lit(False))
    first = {name: feeds[name].where(~late) for name in GAME_FEEDS} | {"rosters": feeds["rosters"]}
    second = {name: feeds[name].where(late) for name in GAME_FEEDS}
    # Made up for this test: a second, different document drops a game's lines, a corrected event and a label
    # never seen before change others, and a new arena row moves the arena of an earlier game.
    again = first["box_scores"].where("gameId is not null and gameId <> ''").limit(1)
    second["box_scores"] = second["box_scores"].unionByName(again.withColumn("homeTeam_statistics_points", F.lit(1)))
    corrected = first["play_events"].where("actionNumber > 5").limit(1)
    second["play_events"] = second["play_events"].unionByName(corrected.withColumn("actionType", F.lit("airball")))
    moved = first["schedule"].where("arenaName is not null").limit(1).withColumn("gameId", F.lit("0029900000009"))
    second["schedule"] = second["schedule"].unionByName(moved.withColumn("arenaCity", F.lit("Elsewhere")))

    folder = str(tmp_path / "refresh")
    take_in_batch(spark, first, 1, folder)
    report = {r.table_name: r for r in take_in_batch(spark, second, 2, folder).collect()}

    def numbered(rows, batch):
        place = F.struct(F.lit(batch).alias("batch"), f"{FILE_ORDER}.file", f"{FILE_ORDER}.row")
        return rows.withColumn(FILE_ORDER, place)

    everything = {name: numbered(first[name], 1).unionByName(numbered(second[name], 2)) for name in GAME_FEEDS}
    full = LayersFromTables(Layers(spark, folder), everything | {"rosters": numbered(feeds["rosters"], 1)})
    for name in KEYS:
        expected = getattr(full, name)
        table = read_table(spark, folder, name).select(*expected.columns)
        assert table.exceptAll(expected).isEmpty() and expected.exceptAll(table).isEmpty(), name
        assert report[name].rows_after == table.count()
    assert report["gameteamtotals"].deleted >= 1 and report["pbp"].updated > 0
    repeated = take_in_batch(spark, second, 2, folder).collect()
    assert all((r.inserted, r.updated, r.deleted) == (0, 0, 0) for r in repeated)


def test_stored_events_are_not_sorted_by_part(spark, tmp_path, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before, during, write = spark.conf.get(setting), [], DataFrameWriter.parquet

    def noted(self, *args, **options):
        during.append(int(spark.conf.get(setting)))
        write(self, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    # More games, each of a season of its own, than files may be open, and one without an id. All are made up.
    games = [f"{season:05d}00000001" for season in range(201, 280)] + [None]
    events = spark.createDataFrame([(game, n) for n in range(3) for game in games], "gameId string, actionNumber int")
    store_batch({"play_events": events}, 1, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "received" / "play_events"))
    # Spark sorts all rows of a task by part unless several files may be open at once.
    assert len(during) == 1 and during[0] > 1 and spark.conf.get(setting) == before
    assert stored.select("game_group").distinct().count() == len(games)
    rows = stored.select(*events.columns)
    assert rows.exceptAll(events).isEmpty() and events.exceptAll(rows).isEmpty()
