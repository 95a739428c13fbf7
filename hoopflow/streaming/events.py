"""Play-by-play ingestion as a restartable Structured Streaming job.

New event files are picked up by a file stream. Each micro-batch writes
its rows (with their place in the source files) to a folder named
after the batch id, replacing that folder, so a batch replayed after a
restart from the checkpoint rewrites exactly the same rows: nothing is lost
or repeated. No watermark is used, so a late row is never dropped.

The silver event table is derived from the stored events as a batch query:
the last listing per (game, event number) in file order, encoded with
dictionaries built over everything stored. Encoding at read time keeps the
dictionary ids equal to those of a full batch build even when a later file
brings a new label.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hoopflow.operators.ordering import latest_where_few_repeat, with_file_order
from hoopflow.plans import dimensions as dims
from hoopflow.plans.silver import encode_events, valid_events


def _store_batch(store_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(store_dir, f"batch_id={batch_id}"))

    return write


def start_event_stream(
    spark: SparkSession,
    source_glob: str,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start a stream that hands each batch of new event rows, with their place in the files, to `on_batch`.

    With `available_now` the query processes everything present and stops;
    otherwise it keeps running and picks up new files. Returns the
    StreamingQuery.
    """
    schema = spark.read.parquet(source_glob).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = with_file_order(reader.parquet(source_glob)).writeStream.foreachBatch(on_batch)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def finish(query, timeout_seconds: int | None = None) -> None:
    """Wait for a streaming query to stop; raise its error if it failed."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()


def stored_events(spark: SparkSession, store_dir: str) -> DataFrame:
    """All event rows written by the stream so far."""
    return spark.read.parquet(store_dir).drop("batch_id")


def silver_events_from_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The silver event table over every stored event: last listing per key, encoded."""
    raw = stored_events(spark, store_dir)
    types = dims.dim_event_types(spark, raw)
    actions = dims.dim_event_actions(spark, raw)
    latest = latest_where_few_repeat(valid_events(raw), ["game_id", "event_num"])
    return encode_events(latest, types, actions)


def ingest_play_events(spark: SparkSession, source_glob: str, work_dir: str, timeout_seconds: int | None = None) -> DataFrame:
    """Run the stream over the available event files to completion; write and return the silver events.

    `work_dir` holds the stored events, the stream checkpoint and the silver table `pbp`; rerunning
    with the same folder resumes from the checkpoint.
    """
    store = os.path.join(work_dir, "events")
    checkpoint = os.path.join(work_dir, "checkpoint")
    finish(start_event_stream(spark, source_glob, _store_batch(store), checkpoint), timeout_seconds)
    table = os.path.join(work_dir, "pbp")
    silver_events_from_store(spark, store).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)
