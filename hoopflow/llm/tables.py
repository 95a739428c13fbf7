"""Reading text tables, writing intermediate tables and joining small lookup tables."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopflow.session import output_dir

# Code points that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"

# A lookup table is broadcast only when it is counted to hold at most this many rows.
BROADCAST_ROWS = 200_000
SALTS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def with_long_id(rows: DataFrame, name: str = "doc_id") -> DataFrame:
    """Turn an id that passed through pandas as text back into a number; as one, it is rounded beside nulls."""
    return rows.withColumn(name, F.col(name).cast("long"))


def written(rows: DataFrame) -> DataFrame:
    """Write rows as Parquet to a new folder of the shared checkpoint space and read them back.

    This cuts the lineage: a lost executor costs one re-read, not a recomputation.
    """
    spark = rows.sparkSession
    path = output_dir(spark, "text", uuid.uuid4().hex)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a written lookup table is counted to be small enough for a broadcast."""
    return table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS


def attach(
    rows: DataFrame, table: DataFrame, keys: dict[str, str], salt: Column, how: str = "left", match_nulls: bool = True
) -> DataFrame:
    """Join a written lookup table to rows; `keys` maps row columns to table columns.

    The table is broadcast when its counted size allows. Beyond that, the table is repeated
    for each salt, so that one key holding a third of all rows still spreads over many tasks.
    """

    def matching() -> list[Column]:
        sides = [(F.col(left), F.col(right)) for left, right in keys.items()]
        return [a.eqNullSafe(b) if match_nulls else a == b for a, b in sides]

    if fits_broadcast(table):
        return rows.join(F.broadcast(table), reduce(Column.__and__, matching()), how).drop(*keys.values())
    salted = table.withColumn("_salt_table", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = rows.withColumn("_salt_row", F.pmod(F.xxhash64(salt), F.lit(SALTS)).cast("int"))
    on = reduce(Column.__and__, [*matching(), F.col("_salt_row") == F.col("_salt_table")])
    return rows.join(salted, on, how).drop("_salt_row", "_salt_table", *keys.values())


def word_count(text: Column) -> Column:
    """Number of white-space separated words; null counts as none."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")


def numbered(rows: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """Rows with `pos`, their gapless place from 0 within `group` under `order`, and `n_group`, the group's size.

    Rows are dealt to partitions by range of group and order, so one group holding most rows still
    spreads over many tasks. The order must tell rows apart unless they are interchangeable.
    """
    keys = [F.col(group), *order]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The id counts rows within a partition; its upper bits are the partition's number.
    placed = written(dealt.withColumn("_id", F.monotonically_increasing_id()))
    runs = placed.groupBy(F.col(group).alias("_group"), F.shiftright("_id", 33).alias("_run")).agg(
        F.min("_id").alias("_first"), F.count("*").alias("_size")
    )
    whole = Window.partitionBy("_group")
    before = F.sum("_size").over(whole.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("_before", F.coalesce(before, F.lit(0))).withColumn("n_group", F.sum("_size").over(whole))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.shiftright("_id", 33) == F.col("_run"))
    pos = F.col("_id") - F.col("_first") + F.col("_before")
    return placed.join(runs, same).select(*rows.columns, pos.alias("pos"), "n_group")
