"""Row order of the source files, latest row per key and top-n per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILE_ORDER = "_file_order"


def with_file_order(df: DataFrame, name: str = FILE_ORDER) -> DataFrame:
    """Add a sortable struct (file path, row index) giving each row's place in its file.

    Must be applied to a DataFrame straight from a file scan: it reads the
    scan's hidden `_metadata` column, which costs no extra pass.
    """
    return df.withColumn(
        name,
        F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")),
    )


def latest_by_key(df: DataFrame, keys: Sequence[str], order: str = FILE_ORDER) -> DataFrame:
    """Keep, for each key, the row with the greatest `order` value.

    Columns that the caller drops later are never read, because the rank needs
    only the keys and the order. Each map task passes on at most one row per key.
    """
    newest = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    ranked = df.withColumn("_rank", F.row_number().over(newest))
    return ranked.where("_rank = 1").drop("_rank")


def latest_in_group(df: DataFrame, group: str, key: str, order: str = FILE_ORDER) -> DataFrame:
    """`latest_by_key` for the keys `group` and `key`, where later steps go through each group by `key`.

    Rows meet by group and are sorted by key, so those steps need no further exchange or sort. A group must be
    small enough for one task, and `key` is never null.
    """
    newest_first = Window.partitionBy(group).orderBy(F.col(key), F.col(order).desc())
    marked = df.withColumn("_last_key", F.lag(key).over(newest_first))
    return marked.where(F.col("_last_key").isNull() | (F.col("_last_key") != F.col(key))).drop("_last_key")


# Places that a key can take in the marks of repeated keys. 64 of them share a row, which bounds the table to a million rows.
MARK_PLACES = 2**26


def latest_where_few_repeat(df: DataFrame, keys: Sequence[str], order: str = FILE_ORDER) -> DataFrame:
    """`latest_by_key` for wide rows whose keys seldom repeat: only rows that may have a rival are moved.

    Repeated keys are found from the keys alone. Each marks one of `MARK_PLACES` places by its hash, and that
    table is small enough to broadcast whatever the number of keys. A row whose place is free stays where it was
    read; the others, among them a few that only share a place, are compared.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(MARK_PLACES))
    repeated = df.groupBy(*keys).count().where("count > 1").select(place.alias("place"))
    marks = F.broadcast(
        repeated.groupBy(F.floor(F.col("place") / 64).alias("_places")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("_marks")
        )
    )
    marked = (F.floor(place / 64) == F.col("_places")) & (F.getbit("_marks", place % 64) == 1)
    rivals = latest_by_key(df.join(marks, marked, "left_semi"), keys, order)
    return df.join(marks, marked, "left_anti").unionByName(rivals)


def first_non_null_by(value: str | Column, order: Column) -> Column:
    """Aggregate: the value with the smallest `order` among rows where it is not null."""
    v = F.col(value) if isinstance(value, str) else value
    return F.min_by(v, F.when(v.isNotNull(), order))


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first `n` rows of each group under `order`, numbered from 1.

    `order` must make rows unique within a group so the result is
    deterministic. Spark inserts a partial group limit before the shuffle
    for a `row_number() <= n` filter, so each map task sends at most `n` rows
    per group and a very large group never lands whole in one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= n)
