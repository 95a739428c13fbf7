"""A scoreboard kept up to date from the play-by-play stream.

Each micro-batch stores its events and then a new board row for every game it touched, worked out from all
events of that game so far. So events may come in any order, late or repeated. Both are written to folders
named after the batch id; a batch replayed after a stop replaces what it wrote before.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.functions import whole_number
from hoopflow.operators.ordering import FILE_ORDER, latest_by_key, latest_where_few_repeat
from hoopflow.plans.silver import valid_events
from hoopflow.streaming.events import finish, start_event_stream

# Stored events are split by game, so that a batch reads back only the parts its games lie in.
GAME_PARTS = 64

STORED = (
    "game_id bigint, event_num int, period tinyint, pc_time string, home_score smallint, away_score smallint, "
    f"{FILE_ORDER} struct<file: string, row: bigint>, batch_id bigint, game_part int"
)
BOARD = (
    "game_id bigint, events bigint, last_event_num int, period tinyint, clock string, home_score smallint, "
    "away_score smallint, leader string"
)


def scoreboard(events: DataFrame) -> DataFrame:
    """Per game: events, the last one's number, period and clock, and the last complete score with its leader.

    `events` holds each event once, in the columns of the silver event table.
    """
    scored = F.when(F.col("home_score").isNotNull() & F.col("away_score").isNotNull(), F.col("event_num"))
    rows = events.groupBy("game_id").agg(
        F.count("*").alias("events"),
        F.max("event_num").alias("last_event_num"),
        F.max_by(F.struct("period", "pc_time"), "event_num").alias("last"),
        F.max_by(F.struct("home_score", "away_score"), scored).alias("score"),
    )
    home, away = F.col("score.home_score"), F.col("score.away_score")
    leader = F.when(home > away, "home").when(home < away, "away").when(home == away, "tied")
    return rows.select(
        "game_id", "events", "last_event_num", "last.period", F.col("last.pc_time").alias("clock"), home, away, leader.alias("leader")
    )


def events_of_touched_games(received: DataFrame, batch_id: int) -> DataFrame:
    """Each event of the games in batch `batch_id` once, as last listed, from all batches received."""
    new = received.where(F.col("batch_id") == batch_id)
    # At most GAME_PARTS numbers.
    parts = [row.game_part for row in new.select("game_part").distinct().collect()]
    touched = received.where(F.col("game_part").isin(parts)).join(new.select("game_id").distinct(), "game_id", "left_semi")
    # Only the few repeated events are sorted with their long place in the files.
    return latest_where_few_repeat(touched, ["game_id", "event_num"])


def _update(event_dir: str, board_dir: str) -> Callable[[DataFrame, int], None]:
    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One open file per part, so that a task needn't sort all its events by part before it writes them.
        spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", GAME_PARTS)
        rows = valid_events(batch).select(
            "game_id",
            "event_num",
            F.col("period").try_cast("tinyint").alias("period"),
            F.col("clock").alias("pc_time"),
            whole_number("scoreHome", "int").try_cast("smallint").alias("home_score"),
            whole_number("scoreAway", "int").try_cast("smallint").alias("away_score"),
            FILE_ORDER,
            F.pmod(F.xxhash64("game_id"), F.lit(GAME_PARTS)).cast("int").alias("game_part"),
        )
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("game_part")
        writer.parquet(os.path.join(event_dir, f"batch_id={batch_id}"))
        received = spark.read.schema(STORED).parquet(event_dir).where(F.col("batch_id") <= batch_id)
        board = scoreboard(events_of_touched_games(received, batch_id))
        board.write.mode("overwrite").parquet(os.path.join(board_dir, f"batch_id={batch_id}"))

    return update


def current_board(spark: SparkSession, work_dir: str) -> DataFrame:
    """The newest row of every game on the board in `work_dir`; may be read while the stream runs."""
    rows = spark.read.schema(f"{BOARD}, batch_id bigint").parquet(os.path.join(work_dir, "board"))
    return latest_by_key(rows, ["game_id"], "batch_id").drop("batch_id")


def follow_games(
    spark: SparkSession,
    source_glob: str,
    work_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start keeping the board in `work_dir` from event files; a later start with the same folder goes on from there."""
    update = _update(os.path.join(work_dir, "events"), os.path.join(work_dir, "board"))
    checkpoint = os.path.join(work_dir, "checkpoint")
    return start_event_stream(spark, source_glob, update, checkpoint, available_now, max_files_per_trigger)


def live_scoreboard(spark: SparkSession, source_glob: str, work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in all event files present that are new to `work_dir` and return the board."""
    finish(follow_games(spark, source_glob, work_dir, max_files_per_trigger=max_files_per_trigger))
    return current_board(spark, work_dir)
