"""Dense code tables built from the distinct labels of a column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def held_in_plan(codes: DataFrame) -> DataFrame:
    """A code table as constant rows of the query plan, read once instead of at each use.

    Only for tables whose ids are one or two bytes wide, which bounds them to 32,767 rows.
    """
    return codes.sparkSession.createDataFrame(codes.toArrow(), codes.schema)


def seed_labels(spark: SparkSession, labels: Sequence[str], name: str = "label") -> DataFrame:
    """A one-column DataFrame of fixed labels."""
    schema = StructType([StructField(name, StringType(), True)])
    return spark.createDataFrame([(x,) for x in labels], schema)


def number_labels(
    labels: DataFrame,
    label: str,
    id_name: str,
    order: Sequence[Column] | None = None,
    start: int = 1,
    id_type: str = "int",
) -> DataFrame:
    """Number one-row-per-label input densely from `start` in `order` (default: the label).

    The window runs without partitioning, but only over distinct labels, whose
    number does not grow with the fact rows. Ids that overflow `id_type` fail
    under ANSI casts rather than wrap.
    """
    order = list(order) if order else [F.col(label)]
    w = Window.orderBy(*order)
    ids = (F.row_number().over(w) + F.lit(start - 1)).cast(id_type)
    return labels.select(ids.alias(id_name), F.col(label))
