"""Mixing sources to target weights with hash thresholds found from histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopflow.llm.tables import attach, read_table, word_count, written

SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2
# Hash bits of the first histogram, and of the one that refines its boundary buckets.
BITS = 12


def source_targets(sizes: DataFrame, weights=SOURCE_WEIGHTS, share: float = TOTAL_SHARE) -> DataFrame:
    """Word targets of a table with one row (source, source_size) per source.

    Sources in code-point order, null last, take the weights in turn and divide `share` of all words
    by them. No target exceeds MOST_REPEATS times its source; what is cut off is divided among
    the others by weight. Sources fill up in order of capacity per weight, so one running sum finds
    which are full.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("capacity", F.col("source_size") * float(MOST_REPEATS))
    order = everything.orderBy(F.col("capacity") / F.col("weight"), F.col("source").asc_nulls_last())
    rows = (
        rows.withColumn("budget", F.sum("source_size").over(everything) * share)
        .withColumn("filled", F.sum("capacity").over(order))
        .withColumn("open_weight", F.sum("weight").over(everything) - F.sum("weight").over(order))
        .withColumn("full", F.col("filled") + F.col("capacity") / F.col("weight") * F.col("open_weight") <= F.col("budget"))
    )
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    fair = F.col("weight") * left / F.nullif(open_weight, F.lit(0.0))
    target = F.when(F.col("full"), F.col("capacity")).otherwise(F.least(fair, F.col("capacity")))
    return rows.select("source", "source_size", target.alias("target"))


def mixing_plan(docs: DataFrame) -> DataFrame:
    """One row per source: its size and target, whole passes over it, and the hash threshold of one more.

    Words are summed by source and hash bucket. The bucket in which the running sum reaches the
    budget is summed again by finer hash bits; all other buckets are taken or left whole.
    Thresholds nest: a smaller budget takes a subset of the documents of a larger one.
    """
    hashed = written(docs.select("source", word_count(F.col("text").cast("string")).alias("size"), _hash_bits().alias("bits")))
    coarse = F.shiftright("bits", BITS)
    histogram = written(hashed.groupBy("source", coarse.alias("bucket")).agg(F.sum("size").alias("words")))
    targets = source_targets(histogram.groupBy("source").agg(F.sum("words").alias("source_size")))
    targets = written(
        targets.withColumn("passes", F.floor(F.coalesce(F.expr("target / nullif(source_size, 0)"), F.lit(0.0))).cast("int"))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
        .withColumn("source_of", F.col("source"))
        .drop("source")
    )
    running = Window.partitionBy("source").orderBy("bucket")
    reached = histogram.withColumn("before", F.sum("words").over(running) - F.col("words")).join(
        targets, F.col("source").eqNullSafe(F.col("source_of"))
    )
    boundary = written(
        reached.where("before <= rest and rest < before + words").select(
            "source_of", F.col("bucket").alias("bucket_of"), (F.col("rest") - F.col("before")).alias("missing")
        )
    )
    inside = attach(
        hashed.withColumn("bucket", coarse), boundary, {"source": "source_of", "bucket": "bucket_of"}, F.col("bits"), "inner"
    )
    fine = inside.groupBy("source", "missing", "bits").agg(F.sum("size").alias("words"))
    fine = fine.withColumn("after", F.sum("words").over(Window.partitionBy("source").orderBy("bits")))
    # The nearest cut may also lie before the bucket's first document.
    cuts = fine.groupBy("source").agg(
        F.min_by("bits", F.abs(F.col("after") - F.col("missing"))).alias("last"),
        F.min(F.abs(F.col("after") - F.col("missing"))).alias("gap"),
        F.first("missing").alias("missing"),
        F.min("bits").alias("lowest"),
    ).select(
        F.col("source").alias("source_cut"),
        F.when(F.col("missing") <= F.col("gap"), F.col("lowest")).otherwise(F.col("last") + 1).alias("threshold"),
    )
    return written(
        targets.join(cuts, F.col("source_of").eqNullSafe(F.col("source_cut")), "left").select(
            "source_of", "source_size", "target", "passes", F.coalesce("threshold", F.lit(0)).alias("threshold")
        )
    )


def _hash_bits():
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 64 - 2 * BITS).cast("int")


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and `_copies`, how often the mix takes each row (0 to MOST_REPEATS)."""
    rows = attach(docs, plan, {"source": "source_of"}, F.col("doc_id"))
    return rows.withColumn("_copies", F.col("passes") + (_hash_bits() < F.col("threshold")).cast("int"))


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mixture itself: rows of `docs`, left out, kept or repeated so that each source nears its target.

    Null sources are one source, null texts have no words, rows that share a doc_id are taken
    together, an empty table stays empty, and the columns are those of `docs`.
    """
    # Packed, the rows' own columns cannot clash with those of the plan.
    packed = docs.select("doc_id", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    taken = with_copies(packed, mixing_plan(docs.select("doc_id", "source", "text"))).where("_copies > 0")
    return taken.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mixture takes from each document, beside its source's size and target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return with_copies(docs, mixing_plan(docs)).withColumn("size", word_count(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("_copies")).alias("taken"), "source"
    )
