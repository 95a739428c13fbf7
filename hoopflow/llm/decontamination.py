"""Benchmark decontamination by spaced seeds: shared passages are found despite changed words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.llm.tables import attach, fits_broadcast, read_table, written

# Each mask ignores the word positions marked 0, so any one changed word is ignored by some mask.
MASKS = ("01110111", "10111011", "11011101", "11101110")
SPAN = 8
# Words compared before and after the start of a hit. Some stretch of at least SHORTEST of them, or a
# shorter item as a whole, must agree in four of five words: items are also quoted in part.
BEFORE, AFTER = 8, 16
SHORTEST = 13
# Letters of scripts written without spaces; each counts as a word.
UNSPACED = "[\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}]"
# The filter for large benchmarks: rows of 512 longs of bits, 32 bits for each seed, 64 MB at most.
FILTER_LONGS = 512
FILTER_BITS = 32
FILTER_ROWS = 16_384


def _words(text: Column) -> Column:
    text = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    ends = "[^\\p{L}\\p{N}]+"
    unspaced = F.split(text, f"{ends}|(?={UNSPACED})|(?<={UNSPACED})", -1)
    return F.array_remove(F.when(text.rlike(UNSPACED), unspaced).otherwise(F.split(text, ends, -1)), "")


def _seeds(texts: DataFrame, id_column: str) -> DataFrame:
    """One row per word position and mask: the masked hash and the words around the position."""
    # 64-bit hashes stand for the words: they compare alike and every row stays small.
    words = texts.select(F.col(id_column).alias("id"), _words(F.col("text")).alias("words"))
    nothing = F.lit(None).cast("bigint")
    padded = F.concat(
        F.array_repeat(nothing, BEFORE), F.transform("words", lambda w: F.xxhash64(w)), F.array_repeat(nothing, AFTER)
    )
    # Short texts have no place. The outer form drops them afterwards; the plain one would check each array
    # for emptiness first and build it twice.
    last = F.size("padded") - BEFORE - AFTER - SPAN
    places = (
        words.select("id", padded.alias("padded"))
        .select("id", "padded", F.explode_outer(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
        .where("at is not null")
    )
    keys = [
        F.xxhash64(F.lit(number), *[F.get("padded", F.col("at") + BEFORE + k) for k, bit in enumerate(mask) if bit == "1"])
        for number, mask in enumerate(MASKS)
    ]
    # The words around a place are cut out only where a broadcast join finds a hit.
    return places.select("id", "padded", "at", F.explode(F.array(*keys)).alias("key")).select(
        "id", F.slice("padded", F.col("at") + 1, BEFORE + AFTER).alias("around"), "key"
    )


def _probes(key: Column) -> list[Column]:
    """The two bits of a filter row that stand for a seed: (place among the longs, place in the long)."""
    return [
        F.struct(
            F.shiftrightunsigned(key, shift).bitwiseAND(FILTER_LONGS - 1).cast("int").alias("long"),
            F.shiftrightunsigned(key, shift + 9).bitwiseAND(63).cast("int").alias("bit"),
        )
        for shift in (32, 47)
    ]


def _likely_seeds(seeds: DataFrame, items: DataFrame) -> DataFrame:
    """The seeds whose hash is among those of `items`, and about one in 250 of the others.

    The filter's size is bounded, so it is broadcast whatever the benchmark's size; beyond the bound, more of the
    other seeds pass.
    """
    keys = items.select("item_key").distinct()
    n_rows = min(FILTER_ROWS, keys.count() * FILTER_BITS // (64 * FILTER_LONGS) + 1)
    bits = keys.select(
        F.pmod("item_key", F.lit(n_rows)).alias("filter_row"), F.explode(F.array(*_probes(F.col("item_key")))).alias("probe")
    )
    longs = bits.groupBy("filter_row", F.col("probe.long").alias("long")).agg(
        F.bit_or(F.expr("shiftleft(1L, probe.bit)")).alias("bits")
    )
    # At most FILTER_LONGS entries are collected for a row.
    filled = F.map_from_entries(F.collect_list(F.struct("long", "bits")))
    table = written(
        longs.groupBy("filter_row").agg(filled.alias("filled")).select(
            "filter_row",
            F.transform(
                F.sequence(F.lit(0), F.lit(FILTER_LONGS - 1)), lambda i: F.coalesce(F.col("filled")[i], F.lit(0).cast("long"))
            ).alias("longs"),
        )
    )
    on = F.pmod("key", F.lit(n_rows)) == F.col("filter_row")
    for probe in _probes(F.col("key")):
        on = on & (F.getbit(F.get("longs", probe["long"]), probe["bit"]) == 1)
    return seeds.join(F.broadcast(table), on).select(*seeds.columns)


def _hits(seeds: DataFrame, items: DataFrame) -> DataFrame:
    """Seeds of documents joined to those of benchmark items with the same hash."""
    if not fits_broadcast(items):
        # Only seeds that a filter lets through are moved, and only items that some document may quote are joined.
        seeds = written(_likely_seeds(seeds, items))
        quoted = seeds.select("key").distinct()
        items = written(items.join(quoted, F.col("item_key") == F.col("key"), "left_semi"))
    return attach(seeds, items, {"key": "item_key"}, F.col("id"), "inner", match_nulls=False)


def _balances(same: Column) -> Column:
    """Running totals that gain 1 for an agreeing word and lose 4 for another: no loss means four of five agree."""
    return F.aggregate(
        same,
        F.array(F.lit(0)),
        lambda sums, agrees: F.array_append(sums, F.element_at(sums, -1) + F.when(agrees, 1).otherwise(-4)),
    )


def _some_stretch_agrees(balances: Column) -> Column:
    shortest = F.least(F.lit(SHORTEST), F.size(balances) - 1)

    def ends_one(total: Column, end: Column) -> Column:
        starts = F.slice(balances, 1, F.greatest(end - shortest + 1, F.lit(0)))
        return (end >= shortest) & (total >= F.array_min(starts))

    return F.exists(F.transform(balances, ends_one), lambda agrees: agrees)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that share a passage with a benchmark item: doc_id, item_id, matched_words.

    Masked hashes of both sides are joined; around each hit the words are compared one by one, and
    the passage counts when enough of them agree. One row is returned per document and item found in
    it, with the most words that agree around one place. Null and short texts, on either side,
    match nothing; repeated rows count once; other columns are ignored.
    """
    items = written(
        _seeds(benchmark, "item_id").select(
            F.col("key").alias("item_key"), F.col("around").alias("item_around"), F.col("id").alias("item_id")
        ).distinct()
    )
    hits = _hits(_seeds(docs, "doc_id"), items)
    # Places before and after the item's own words are left out.
    pairs = F.filter(F.arrays_zip("around", "item_around"), lambda pair: pair["item_around"].isNotNull())
    same = F.transform(pairs, lambda pair: F.coalesce(pair["around"] == pair["item_around"], F.lit(False)))
    rows = hits.select("id", "item_id", same.alias("same"))
    agree = F.size(F.filter("same", lambda agrees: agrees)).alias("agree")
    rows = rows.select("id", "item_id", agree, _balances(F.col("same")).alias("balances"))
    verified = _some_stretch_agrees(F.col("balances"))
    # Verified after the join, not in its condition: only hits are compared, and probing stays compiled.
    most = F.max(F.when(verified, F.col("agree"))).alias("matched_words")
    return rows.groupBy(F.col("id").alias("doc_id"), "item_id").agg(most).where("matched_words is not null")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of `docs` whose text shares no passage with the benchmark.

    Texts alone decide, so ids may be null or shared. Null texts and repeated clean rows stay, the columns
    are those of `docs`, and an empty table stays empty. Only hashes of contaminated texts are moved.
    """
    key = F.xxhash64("text")
    found = find_contamination(docs.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("found"))
    packed = docs.select(key.alias("_text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    clean = attach(packed, written(found.distinct()), {"_text": "found"}, F.col("_text"), "left_anti", match_nulls=False)
    return clean.select("_row.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark passages, with each item found."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
