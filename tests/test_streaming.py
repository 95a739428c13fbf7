"""The play-by-play stream resumes from its checkpoint and ends equal to the batch build."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from hoopflow.operators.ordering import with_file_order
from hoopflow.plans import dimensions as dims
from hoopflow.plans.silver import silver_play_by_play
from hoopflow.streaming.events import ingest_play_events, stored_events
from hoopflow.streaming.scoreboard import STORED, events_of_touched_games, live_scoreboard, scoreboard
from tests.oracle import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.select("game_id", "event_num", "event_msg_type", "event_action_type", "neutral_description").collect())


def test_stream_resumes_and_matches_batch_build(spark, tmp_path):
    table = pq.read_table(os.path.join(data_dir("sf0.001"), "play_events.parquet"))
    half = table.num_rows // 2
    src = tmp_path / "source"
    src.mkdir()
    work = str(tmp_path / "work")
    glob = str(src / "*.parquet")

    pq.write_table(table.slice(0, half), src / "part-a.parquet")
    first = ingest_play_events(spark, glob, work)
    assert first.count() > 0

    pq.write_table(table.slice(half), src / "part-b.parquet")
    resumed = ingest_play_events(spark, glob, work)

    raw = with_file_order(spark.read.parquet(glob))
    expected = silver_play_by_play(raw, dims.dim_event_types(spark, raw), dims.dim_event_actions(spark, raw))
    assert _rows(resumed) == _rows(expected)
    # Each source row is stored once: the resumed run read only the new file.
    assert stored_events(spark, os.path.join(work, "events")).count() == table.num_rows

    again = ingest_play_events(spark, glob, work)
    assert _rows(again) == _rows(expected)
    assert stored_events(spark, os.path.join(work, "events")).count() == table.num_rows


def test_scoreboard_follows_events_in_any_order_of_arrival(spark, tmp_path):
    table = pq.read_table(os.path.join(data_dir("odd"), "play_events.parquet"))
    third = table.num_rows // 3 + 1
    src = tmp_path / "source"
    src.mkdir()
    glob, work = str(src / "*.parquet"), str(tmp_path / "work")
    # The later events arrive first, and the last file repeats some that are known.
    arrivals = [("c", table.slice(2 * third)), ("a", table.slice(0, third)), ("b", table.slice(third, third)), ("d", table.slice(5, third))]
    for name, part in arrivals:
        pq.write_table(part, src / f"{name}.parquet")
        board = live_scoreboard(spark, glob, work, max_files_per_trigger=1)
        raw = with_file_order(spark.read.parquet(glob))
        events = silver_play_by_play(raw, dims.dim_event_types(spark, raw), dims.dim_event_actions(spark, raw))
        assert sorted(map(tuple, board.collect())) == sorted(map(tuple, scoreboard(events).collect()))


def test_scoreboard_rows(spark):
    rows = [
        (1, 3, 2, "b", 7, 5), (1, 9, 4, None, None, 8), (1, 5, 3, "c", 9, 9), (2, 1, 1, "a", None, None), (3, 2, 1, "x", 0, 2), (3, 1, 1, "y", 5, 0),
    ]
    schema = "game_id bigint, event_num int, period tinyint, pc_time string, home_score smallint, away_score smallint"
    assert sorted(map(tuple, scoreboard(spark.createDataFrame(rows, schema)).collect())) == [
        (1, 3, 9, 4, None, 9, 9, "tied"), (2, 1, 1, 1, "a", None, None, None), (3, 2, 2, 1, "x", 0, 2, "away"),
    ]


def test_board_sorts_only_repeated_events(spark, capsys):
    # Made-up events: one is listed twice, and game 2 has none in the newest batch.
    rows = [
        (1, 1, 1, "a", 0, 0, ("f", 1), 0, 5), (1, 2, 1, "b", 2, 0, ("f", 2), 0, 5), (2, 1, 1, "c", 0, 0, ("f", 3), 0, 5),
        (1, 2, 1, "d", 3, 0, ("g", 1), 1, 5),
    ]
    found = events_of_touched_games(spark.createDataFrame(rows, STORED), 1)
    assert sorted((r.game_id, r.event_num, r.pc_time) for r in found.collect()) == [(1, 1, "a"), (1, 2, "d")]
    found.explain("simple")
    assert "LeftAnti" in capsys.readouterr().out
