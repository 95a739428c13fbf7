"""Resolving raw roster and box-score labels to dimension ids.

The `with_` functions add an id column to any rows by joining small tables
made from the dimension. Each of these has unique keys, so Spark leaves the
join out of queries that do not use the id. The `_lookup` functions give the
same ids per distinct raw value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopflow.operators.lookups import label_substrings

# Position abbreviations that resolve through another standard code.
POSITION_ALIASES = {
    "PG": "G",
    "SG": "G",
    "SF": "F",
    "PF": "F",
    "C": "C",
    "PG-SG": "G",
    "SG-SF": "G-F",
    "SF-PF": "F",
    "PF-C": "F-C",
    "C-PF": "C-F",
}


def _joined(rows: DataFrame, key: Column, keys: DataFrame, name: str) -> DataFrame:
    """Left join of a two-column table (unique key, id) on `key`, the id under `name`."""
    return rows.join(keys.toDF("_key", name), key == F.col("_key"), "left").drop("_key")


def _containing(dim: DataFrame, label: str, id_name: str) -> DataFrame:
    return label_substrings(dim, label, id_name).select("_sub", id_name)


def with_contained(
    rows: DataFrame, value: str, dim: DataFrame, label: str, id_name: str, name: str, default: int = 1
) -> DataFrame:
    """Rows with `name`: the lowest id whose label contains the raw value (literal, case ignored).

    Null, empty and unmatched values get `default`.
    """
    found = _joined(rows, F.lower(F.col(value)), _containing(dim, label, id_name), "_found")
    return found.withColumn(name, F.coalesce("_found", F.lit(default)).cast(dim.schema[id_name].dataType)).drop("_found")


def with_equal_or_contained(rows: DataFrame, value: str, dim: DataFrame, label: str, id_name: str, name: str) -> DataFrame:
    """Rows with `name`: the id of the label equal to the raw value, else as `with_contained`."""
    rows = with_contained(rows, value, dim, label, id_name, name)
    rows = _joined(rows, F.col(value), dim.groupBy(label).agg(F.min(id_name)), "_exact")
    return rows.withColumn(name, F.coalesce("_exact", name)).drop("_exact")


def with_position(rows: DataFrame, value: str, positions: DataFrame, name: str = "position_id") -> DataFrame:
    """Rows with `name`, the id of a raw position: exact code, alias, substring (case ignored), else 1."""
    codes = positions.groupBy("position_code").agg(F.min("position_id"))
    alias = F.try_element_at(F.create_map(*[F.lit(x) for kv in POSITION_ALIASES.items() for x in kv]), F.col(value))
    rows = _joined(rows, F.col(value), codes, "_exact")
    rows = _joined(rows, alias, codes, "_alias")
    rows = _joined(rows, F.lower(F.col(value)), _containing(positions, "position_code", "position_id"), "_found")
    resolved = F.when(F.col(value) == "", F.lit(1)).otherwise(F.coalesce("_exact", "_alias", "_found", F.lit(1)))
    return rows.withColumn(name, resolved.cast("tinyint")).drop("_exact", "_alias", "_found")


def contains_lookup(values: DataFrame, value: str, dim: DataFrame, label: str, id_name: str, default: int = 1) -> DataFrame:
    """(value, id) per distinct raw value, by `with_contained`."""
    return with_contained(values.select(value).distinct(), value, dim, label, id_name, id_name, default)


def position_lookup(values: DataFrame, value: str, positions: DataFrame) -> DataFrame:
    """(value, position_id) per distinct raw position, by `with_position`."""
    return with_position(values.select(value).distinct(), value, positions)


def affiliation_lookup(values: DataFrame, value: str, affiliations: DataFrame) -> DataFrame:
    """Per distinct raw affiliation: exact label, else case-insensitive label, else the None entry.

    Null stays null. Values are not trimmed.
    """
    label, lowest = F.col("affiliation_type"), F.min("affiliation_id")
    rows = _joined(values.select(value).distinct(), F.col(value), affiliations.groupBy(label).agg(lowest), "_exact")
    rows = _joined(rows, F.lower(F.col(value)), affiliations.groupBy(F.lower(label)).agg(lowest), "_folded")
    none_id = affiliations.where(label == "None").agg(lowest)
    resolved = F.when(F.col(value).isNotNull(), F.coalesce("_exact", "_folded", none_id.scalar()))
    return rows.select(F.col(value), resolved.cast("smallint").alias("affiliation_id"))
