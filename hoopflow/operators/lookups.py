"""Substring matches against small code tables, as equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_substrings(dim: DataFrame, label: str, id_name: str) -> DataFrame:
    """Every non-empty substring of each lower-cased label, with the lowest id containing it.

    Turns "label contains value, ignoring case" into an equi-join on the
    substring. The table grows with the square of label length and the number
    of labels, never with the facts.
    """
    low = F.lower(F.col(label))
    n = F.length(low)
    subs = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: F.transform(F.sequence(F.lit(1), F.greatest(n - i + 1, F.lit(1))), lambda k: F.substring(low, i, k)),
        )
    )
    exploded = dim.where(n > 0).select(F.explode(F.array_distinct(subs)).alias("_sub"), F.col(id_name))
    return exploded.where(F.col("_sub") != "").groupBy("_sub").agg(F.min(id_name).alias(id_name))
