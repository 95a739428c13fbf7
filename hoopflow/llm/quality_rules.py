"""Quality rules whose thresholds adapt to each language and source through quantile sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.llm.tables import WHITE_SPACE, attach, read_table, word_count, written

SYMBOLS = "[#*$%&|<>]"
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
# A document fails when a measure exceeds its group's upper quartile by this many times the
# distance from median to upper quartile, and by no less than the measure's own margin.
FENCE = 8.0
MARGINS = {"symbol_share": 0.1, "word_length": 4.0, "dup_line_share": 0.3}


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _lines() -> Column:
    return F.filter(F.split(_text(), "\n", -1), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))


def _with_counts(docs: DataFrame) -> DataFrame:
    """Replace `text` by its counts.

    n_repeat_words counts the words covered by word windows that occur at least twice in their text.
    """
    words = F.filter(F.split(_text(), WHITE_SPACE, -1), lambda w: w != "")
    rows = docs.withColumn("_lines", _lines()).withColumn("_words", words)
    rows = (
        rows.withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(_text(), F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .drop("_lines", "text")
    )
    last = F.size("_words") - WINDOW_WORDS + 1
    shifted = [F.slice("_words", first, last).alias(f"w{first}") for first in range(1, WINDOW_WORDS + 1)]
    hashes = F.transform(F.arrays_zip(*shifted), lambda window: F.xxhash64(window))
    rows = rows.withColumn("_hashes", F.when(last >= 1, hashes).otherwise(F.array().cast("array<bigint>"))).drop("_words")
    # Only texts in which some window occurs twice need their windows sorted.
    windows = F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    empty = F.array().cast("array<struct<h:bigint,i:int>>")
    rows = rows.withColumn("_windows", F.when(repeats, F.sort_array(windows)).otherwise(empty)).drop("_hashes")
    repeated = F.filter(
        "_windows",
        lambda w, j: (w["h"] == F.get("_windows", j - 1)["h"]) | (w["h"] == F.get("_windows", j + 1)["h"]),
    )
    starts = F.sort_array(F.transform(repeated, lambda w: w["i"]))
    first = F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("n"))
    covered = F.aggregate(
        starts,
        first,
        lambda seen, i: F.struct(i.alias("last"), (seen["n"] + F.least(i - seen["last"], F.lit(WINDOW_WORDS))).alias("n")),
        lambda seen: seen["n"].cast("long"),
    )
    return rows.withColumn("n_repeat_words", covered).drop("_windows")


def _with_shares(counted: DataFrame) -> DataFrame:
    """Add the shares that the adaptive thresholds judge."""
    return (
        counted.withColumn("symbol_share", F.expr("n_symbols / nullif(word_chars, 0)"))
        .withColumn("word_length", F.expr("word_chars / nullif(n_words, 0)"))
        .withColumn("dup_line_share", F.expr("n_dup_lines / nullif(n_lines, 0)"))
    )


def adaptive_thresholds(measured: DataFrame) -> DataFrame:
    """Upper limits of each measure per language and source, from mergeable KLL sketches.

    No group's limit exceeds what is usual for its language by more than the measure's margin, so a
    bad or tiny group cannot raise its own limit. Usual is the lower of two limits: that of the merged
    sketches, which many small bad sources cannot raise, and the median over the language's sources,
    which one large bad source cannot raise.
    """
    sketches = written(
        measured.groupBy(F.col("lang").alias("lang_of"), F.col("source").alias("source_of")).agg(
            *[F.kll_sketch_agg_double(F.col(name).cast("double")).alias(name) for name in MARGINS]
        )
    )

    def limit(name: str) -> Column:
        middle, upper = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, 0.75))
        fence = upper + F.greatest(FENCE * (upper - middle), F.lit(MARGINS[name]))
        return F.when(F.kll_sketch_get_n_double(name) > 0, fence).alias(f"{name}_limit")

    limits = [limit(name) for name in MARGINS]
    groups = sketches.select("lang_of", "source_of", *limits)
    merged = sketches.groupBy("lang_of").agg(*[F.kll_merge_agg_double(name).alias(name) for name in MARGINS])
    medians = groups.groupBy(F.col("lang_of").alias("lang_median")).agg(
        *[F.percentile_approx(f"{name}_limit", 0.5).alias(f"{name}_median") for name in MARGINS]
    )
    usual = merged.select("lang_of", *limits).join(medians, F.col("lang_of").eqNullSafe(F.col("lang_median")))
    usual = usual.select(
        F.col("lang_of").alias("lang_usual"),
        *[(F.least(f"{name}_limit", f"{name}_median") + MARGINS[name]).alias(f"{name}_usual") for name in MARGINS],
    )
    return groups.join(usual, F.col("lang_of").eqNullSafe(F.col("lang_usual"))).select(
        "lang_of",
        "source_of",
        *[
            F.when(F.col(f"{name}_limit").isNotNull(), F.least(f"{name}_limit", f"{name}_usual")).alias(f"{name}_limit")
            for name in MARGINS
        ],
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """Every row of `docs` with its text replaced by counts, `base_failed` and `kept`.

    Texts are read once: the counts are written, and thresholds and verdicts come from them.

    A document goes when it has too few words, repeats itself too much, or lies far above what is
    usual for its language and source in symbols, word length or repeated lines. Null and
    empty texts have no words and fail; null languages and sources form groups of their own;
    repeated rows are each judged.
    """
    measured = _with_shares(written(_with_counts(docs)))
    limits = written(adaptive_thresholds(measured))
    rows = attach(measured, limits, {"lang": "lang_of", "source": "source_of"}, F.col("doc_id"))
    failed = (F.col("n_words") < FEWEST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    usual = F.lit(True)
    for name in MARGINS:
        usual = usual & F.coalesce(F.col(name) <= F.col(f"{name}_limit"), F.lit(True))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & usual)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of `docs` that pass the quality rules, with its columns."""
    needed = docs.select("doc_id", "text", "lang", "source", F.struct(*docs.columns).alias("_row"))
    return judge_quality(needed).where("kept").select("_row.*")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
