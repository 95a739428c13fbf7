"""The folder scan: columns aligned by name, rows tagged with their file, unreadable files reported."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hoopflow.sources.documents import scan_with_lineage
from tests.oracle import data_dir


def test_scan_aligns_columns_tags_files_and_reports_unreadable(spark):
    folder = tempfile.mkdtemp(prefix="hoopflow-scan-")
    first = spark.createDataFrame([("g1", 1, "Jump Shot"), ("g1", 1, "Jump Shot")], "gameId string, actionNumber int, description string")
    second = spark.createDataFrame([("g2", 7)], "gameId string, actionNumber int")
    first.coalesce(1).write.parquet(os.path.join(folder, "staging_a"))
    second.coalesce(1).write.parquet(os.path.join(folder, "staging_b"))
    for staged, name in (("staging_a", "events_a.parquet"), ("staging_b", "events_b.parquet")):
        part = [f for f in os.listdir(os.path.join(folder, staged)) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, staged, part), os.path.join(folder, name))
    # Made-up bytes standing in for a damaged file in the feed folder.
    with open(os.path.join(folder, "events_c.parquet"), "wb") as broken:
        broken.write(b"not a parquet file")

    rows, skipped = scan_with_lineage(spark, folder, "events_*.parquet")
    got = sorted(tuple(r) for r in rows.select("gameId", "actionNumber", "description", "source_file").collect())
    assert got == [
        ("g1", 1, "Jump Shot", "events_a.parquet"),
        ("g1", 1, "Jump Shot", "events_a.parquet"),
        ("g2", 7, None, "events_b.parquet"),
    ]
    assert [r.file_name for r in skipped.collect()] == ["events_c.parquet"]


def test_partly_damaged_file_is_reported(spark, tmp_path):
    folder = str(tmp_path / "feed")
    rows = [(i, f"{i * 7919 % 10007:05d}" * 20) for i in range(3000)]
    table = pa.table({"id": [r[0] for r in rows], "note": [r[1] for r in rows]})
    os.makedirs(folder)
    for name in ("whole.parquet", "damaged.parquet"):
        pq.write_table(table, os.path.join(folder, name), row_group_size=1500, use_dictionary=False)
    damaged = os.path.join(folder, "damaged.parquet")
    chunk = pq.ParquetFile(damaged).metadata.row_group(1).column(1)
    # Made-up damage: the second row group's text column is overwritten, the footer stays whole.
    with open(damaged, "r+b") as file:
        file.seek(chunk.data_page_offset)
        file.write(b"\xff" * chunk.total_compressed_size)

    _, report = scan_with_lineage(spark, folder)
    assert [tuple(r) for r in report.collect()] == [("damaged.parquet", 3000, 1500)]


def test_missing_feed_is_typed_empty_and_reported(spark, tmp_path):
    from hoopflow.plans.layers import Layers
    from hoopflow.sources.feeds import FEEDS, load_feeds, read_feed

    for name in FEEDS[:3]:
        rows = read_feed(spark, data_dir("sf0.001"), name)
        (rows.limit(0) if name == "rosters" else rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    feeds, report = load_feeds(spark, str(tmp_path))
    found = {(r.feed, r.found, r.row_count > 0) for r in report.collect()}
    assert found == {("schedule", True, True), ("rosters", True, False), ("box_scores", True, True), ("play_events", False, False)}
    assert feeds["play_events"].schema == read_feed(spark, data_dir("sf0.001"), "play_events").schema
    # Later steps run unchanged on the stand-in.
    assert Layers(spark, str(tmp_path)).pbp.isEmpty()


def test_documents_from_both_formats(spark, tmp_path):
    from hoopflow.sources.documents import document_summary, read_game_documents

    folder = str(tmp_path)
    given = spark.read.parquet(os.path.join(data_dir("odd"), "box_scores.parquet"))
    odd = F.coalesce(F.col("gameId").rlike("[13579]$"), F.lit(False))
    given.where(~odd).write.mode("append").parquet(folder)
    given.where(odd).write.mode("append").json(folder)
    given.limit(0).coalesce(1).write.mode("append").parquet(folder)
    # Damaged on purpose for this test.
    (tmp_path / "broken.parquet").write_bytes(b"PAR1 and nothing more")
    (tmp_path / "broken.json").write_text('{"gameId": "1"')
    documents, unreadable = read_game_documents(spark, folder)
    assert {r.file_name for r in unreadable.collect()} == {"broken.parquet", "broken.json"}
    expected = document_summary(given.withColumn("source_format", F.when(odd, "json").otherwise("parquet")))
    found = document_summary(documents)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
