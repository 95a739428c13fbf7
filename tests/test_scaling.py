"""Steps that must not move whole tables or gather one column's values in one task. All rows are made up."""

from __future__ import annotations

import re

from hoopflow.functions import duration_minutes, whole_number
from hoopflow.operators.ordering import latest_by_key, latest_in_group, latest_where_few_repeat
from hoopflow.plans import dimensions as dims
from hoopflow.plans.silver import silver_play_by_play
from hoopflow.sources.feeds import read_feed
from hoopflow.sources.schemas import feed_schema


def test_latest_rows_where_few_repeat(spark):
    rows = [(i, 1, i, "only") for i in range(500)] + [(7, 1, 900, "newer"), (7, 1, 3, "older"), (None, 2, 1, "a"), (None, 2, 2, "b")]
    table = spark.createDataFrame(rows, "game bigint, event int, place int, text string")
    found = latest_where_few_repeat(table, ["game", "event"], "place")
    expected = latest_by_key(table, ["game", "event"], "place")
    assert found.count() == 501 and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_latest_rows_in_groups(spark):
    rows = [(g, i, i, "only") for g in (1, 2, None) for i in range(50)]
    rows += [(1, 7, 900, "newest"), (1, 7, 800, "newer"), (2, 0, -1, "older"), (None, 49, 99, "newer")]
    table = spark.createDataFrame(rows, "game bigint, event int, place int, text string")
    found = latest_in_group(table, "game", "event", "place")
    expected = latest_by_key(table, ["game", "event"], "place")
    assert found.count() == 150 and found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_usual_and_odd_forms_read_alike(spark):
    texts = ["PT11M42.00S", "PT11M42.00S\n", "PT1H2M3S", "PT", "PT5M", "", None, "x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(duration_minutes("t").alias("m")).collect()
    assert [None if r.m is None else round(r.m, 4) for r in rows] == [11.7, 11.7, 62.05, 0.0, 5.0, None, None, None]
    numbers = spark.createDataFrame([(t,) for t in ["12", " 12 ", "12.0", "1.5", "", None, "x"]], "t string")
    assert [r.n for r in numbers.select(whole_number("t", "int").alias("n")).collect()] == [12, 12, 12, None, None, None, None]


def test_event_table_code_can_be_compiled(spark, tmp_path, capsys):
    """The Java runtime leaves methods of more than 8,000 bytes uncompiled, which makes them many times slower."""
    spark.createDataFrame([], feed_schema("play_events")).write.parquet(str(tmp_path / "play_events.parquet"))
    events = read_feed(spark, str(tmp_path), "play_events", file_order=True)
    types, actions = dims.dim_event_types(spark, events), dims.dim_event_actions(spark, events)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for few_columns in (False, True):
            silver_play_by_play(events, types, actions, few_columns).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
