"""Primary and foreign key checks that return their findings as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values seen more than once, with `occurrences`. Nulls compare equal."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def orphan_keys(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, skip_if_empty: bool = True) -> DataFrame:
    """Distinct non-null child values with no parent row, with the child row count.

    Child values are counted before the anti join, so the shuffle carries one
    partial count per value and map task. With `skip_if_empty`, nothing is
    reported when either table has no rows.
    """
    counts = child.where(F.col(child_col).isNotNull()).groupBy(child_col).agg(F.count(F.lit(1)).alias("occurrences"))
    parents = parent.select(F.col(parent_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    orphans = counts.join(parents, counts[child_col] == parents["_parent_key"], "left_anti")
    if skip_if_empty:
        # An empty child gives no orphans anyway; an empty parent skips the
        # check. The emptiness test is a one-row scalar subquery, not an action.
        parent_rows = parent.limit(1).agg(F.count(F.lit(1)))
        orphans = orphans.where(parent_rows.scalar() > 0)
    return orphans
