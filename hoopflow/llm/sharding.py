"""Sharding by proportional interleaving: every shard repeats the mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopflow.llm.tables import read_table, written

SHARDS = 16
SEED = 20_240_501
# Rows are ranked within ranges of their hash, so no source or range lands in one task.
RANGES = 4096


def _ranked(rows: DataFrame, group: list[str], place: Column, order: list[str], name: str) -> DataFrame:
    """Add the 0-based rank `name` of each row within its group, and the group's size `name`_of.

    `place` is a range number that grows with the order. Ranges are counted first; a row's rank
    is the count of all earlier ranges plus its rank inside its own.
    """
    rows = rows.withColumn("_range", place)
    inside = Window.partitionBy(*group, "_range")
    rows = rows.withColumn(name, F.row_number().over(inside.orderBy(*order)))
    # At most RANGES rows for each group.
    counts = rows.groupBy(*group, "_range").agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    before = counts.select(
        *[F.col(c).alias(f"_{c}_of") for c in group],
        F.col("_range").alias("_range_of"),
        (F.sum("_n").over(whole.orderBy("_range")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(whole).alias(f"{name}_of"),
    )
    on = F.col("_range") == F.col("_range_of")
    for column in group:
        on = on & (F.col(column) == F.col(f"_{column}_of"))
    return (
        rows.join(before, on)
        .withColumn(name, F.col(name) + F.col("_before") - 1)
        .drop("_range", "_range_of", "_before", *[f"_{c}_of" for c in group])
    )


def assign_shards(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Put every row into a shard 0 to `shards` - 1 and a gapless slot within it.

    Rows are shuffled by a seeded hash within their source and ordered by their fractional rank in it;
    equal cuts of that order give shards whose row counts differ by at most one and whose sources
    match the whole. Returns doc_id, source, size (UTF-8 bytes plus 1), text_crc32, shard and slot.
    Null sources form a source of their own, null texts count as empty, repeated rows get a
    slot each, and other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.lit(seed), "doc_id").alias("_hash"),
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("_source"),
    )
    rows = written(rows)
    part = F.shiftrightunsigned("_hash", 52).cast("int")
    # An unsigned top part and the signed rest keep the same order within a range.
    ranked = _ranked(rows, ["_source"], part, ["_hash", "doc_id", "text_crc32", "size"], "_rank")
    placed = ranked.withColumn("_share", (F.col("_rank") + 0.5) / F.col("_rank_of")).drop("_rank", "_rank_of")
    order = ["_share", "_source", "_hash", "doc_id", "text_crc32", "size"]
    spread = _ranked(written(placed), [], F.floor(F.col("_share") * RANGES).cast("int"), order, "_place")
    shard = F.expr(f"(_place * {int(shards)}) div _place_of")
    first = F.expr(f"(shard * _place_of + {int(shards) - 1}) div {int(shards)}")
    return spread.withColumn("shard", shard.cast("int")).select(
        "doc_id", "source", "size", "text_crc32", "shard", (F.col("_place") - first).cast("long").alias("slot")
    )


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document; shards hold equal numbers of rows."""
    return assign_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )
