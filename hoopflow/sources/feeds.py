"""Readers for the four raw feeds (schedule, rosters, box scores, play-by-play).

A feed is a Parquet file or a folder of Parquet files named after the feed
below a feed folder. Rows keep their place in the source as a sortable
(file, row) struct, because several cleaning rules keep the last listing of
a key "in file order".
"""

from __future__ import annotations

import logging
import os
import weakref
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hoopflow.operators.ordering import FILE_ORDER, with_file_order
from hoopflow.sources.schemas import feed_schema

log = logging.getLogger(__name__)

FEEDS = ("schedule", "rosters", "box_scores", "play_events")


def feed_path(folder: str, name: str) -> str:
    """Path of a feed below `folder`: `<name>.parquet` (a file or a folder of files)."""
    return os.path.join(folder, f"{name}.parquet")


def find_feed(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """One raw feed, or None if the folder does not hold it."""
    try:
        return spark.read.parquet(feed_path(folder, name))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_feed(spark: SparkSession, folder: str, name: str, file_order: bool = False) -> DataFrame:
    """Read one raw feed; with `file_order`, add the `_file_order` struct of each row.

    A missing feed is logged and gives a table without rows that has the declared columns.
    """
    df = find_feed(spark, folder, name)
    if df is not None:
        return with_file_order(df) if file_order else df
    log.warning("no %s feed in %s: continuing with an empty one", name, folder)
    empty = spark.createDataFrame([], feed_schema(name))
    return empty.withColumn(FILE_ORDER, F.lit(None).cast("struct<file: string, row: bigint>")) if file_order else empty


def load_feeds(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """The four feeds by name, and a report with one row per feed and column.

    The report has feed, column_name, data_type (`array` for any list), found, which is false for a missing
    feed, and row_count, which is 0 for a missing feed and for one that is present without rows.
    """
    feeds = {name: read_feed(spark, folder, name) for name in FEEDS}
    parts = []
    for name, rows in feeds.items():
        types = [(f.name, f.dataType.simpleString().partition("<")[0]) for f in rows.schema.fields]
        columns = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("data_type")) for c, t in types])
        found = find_feed(spark, folder, name) is not None
        counted = rows.agg(F.count("*").alias("row_count"))
        parts.append(counted.select(F.lit(name).alias("feed"), F.inline(columns), F.lit(found).alias("found"), "row_count"))
    return feeds, reduce(DataFrame.unionByName, parts)


# Column names per DataFrame object. PySpark fetches the schema from the JVM
# on every `columns` call; feeds with nested documents have large schemas and
# the builders ask about many optional columns.
_COLUMN_NAMES: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def column_names(df: DataFrame) -> frozenset:
    """The top-level column names of `df`, fetched once per DataFrame object."""
    names = _COLUMN_NAMES.get(df)
    if names is None:
        names = frozenset(df.columns)
        _COLUMN_NAMES[df] = names
    return names


def has(df: DataFrame, name: str) -> bool:
    return name in column_names(df)


def col_or(df: DataFrame, name: str, dtype: DataType | str, default=None) -> Column:
    """The column if the table has it, else a typed constant (null by default)."""
    if has(df, name):
        return F.col(f"`{name}`")
    return F.lit(default).cast(dtype)


def first_present(df: DataFrame, names, dtype: DataType | str, default=None) -> Column:
    """The first of several alias columns the table has, else a typed constant."""
    for n in names:
        if has(df, n):
            return F.col(f"`{n}`")
    return F.lit(default).cast(dtype)


__all__ = ["FEEDS", "FILE_ORDER", "feed_path", "find_feed", "read_feed", "load_feeds", "column_names", "has", "col_or", "first_present"]
