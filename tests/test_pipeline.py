"""The full refresh writes every table whole, reruns to the same result, and stops on findings."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hoopflow import jobs
from hoopflow.functions import whole_number
from hoopflow.plans.layers import GOLD_TABLES, SILVER_TABLES
from hoopflow.plans.quality import ValidationError, raise_on_findings
from tests.oracle import data_dir

FEEDS = ("schedule", "rosters", "box_scores", "play_events")


@pytest.fixture(scope="module")
def clean_feeds(spark, tmp_path_factory):
    """The smallest feeds with play-by-play limited to scheduled games, so every key check passes."""
    src = data_dir("sf0.001")
    out = str(tmp_path_factory.mktemp("clean-feeds"))
    feeds = {name: spark.read.parquet(os.path.join(src, f"{name}.parquet")) for name in FEEDS}
    scheduled = feeds["schedule"].select(whole_number("gameId").alias("_gid")).where(F.col("_gid").isNotNull()).distinct()
    events = feeds["play_events"]
    feeds["play_events"] = events.join(scheduled, whole_number(events["gameId"]) == scheduled["_gid"], "left_semi")
    for name, df in feeds.items():
        df.write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_error_names_a_report_with_all_findings(spark):
    with pytest.raises(ValidationError) as failed:
        raise_on_findings(spark.range(25), "trial", shown=10)
    assert "25 findings" in str(failed.value) and len(failed.value.findings) == 10
    assert spark.read.parquet(failed.value.report_path).count() == 25


def test_validation_can_fail_after_listing_its_findings(spark):
    with pytest.raises(ValidationError) as err:
        jobs.validate_silver(spark, data_dir("sf0.001"), fail=True)
    assert any(row.table_name == "pbp" for row in err.value.findings)
    assert jobs.validate_gold(spark, data_dir("sf0.001"), fail=True).isEmpty()


def test_repeated_publishing_and_streaming_jobs(spark, clean_feeds, tmp_path):
    first, second = (jobs.publish_tables(spark, clean_feeds, folder=str(tmp_path / "catalog")).collect() for _ in range(2))
    assert first == second and {r.table_name for r in first} == {*SILVER_TABLES, *GOLD_TABLES}
    assert all(r.rows_published == r.rows_total for r in first)
    expected = sorted(map(tuple, jobs.silver_play_by_play(spark, clean_feeds).collect()), key=str)
    for _ in range(2):
        assert sorted(map(tuple, jobs.stream_play_events(spark, clean_feeds).collect()), key=str) == expected
