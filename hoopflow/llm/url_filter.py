"""URL filter: rules on hosts and folders, held in a Bloom filter cascade.

A Bloom filter never misses a listed key but lets some others pass. The cascade mends that: its first
level encodes the listed keys, the second the unlisted keys of the corpus that pass the first, the third
the listed keys that pass the second, and so on until nothing passes wrongly. Over every key of the
corpus the answer is then exact. The levels travel with the query plan, so URLs are judged where they
are read, without a join or a shuffle. Their size grows with the list of rules, not with the corpus: lists
of some hundred thousand keys fit, millions would burden the driver.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopflow.llm.tables import written

# Words that mark a host as spam where no rule fits.
BLOCKED_WORDS = ("casino", "payday", "pills", "poker", "porn", "spam", "viagra", "xxx")
# Before a blocked word's key: a character that no host contains.
WORD_MARK = "#"
# Share of unlisted keys that may pass a level after the first.
PASSING = 0.5


class Level(NamedTuple):
    """One Bloom filter: its place in the cascade, its bits as 64-bit words, and hashes per key."""

    number: int
    words: list[int]
    hashes: int

    def places(self, key: Column) -> list[Column]:
        bits = F.lit(64 * len(self.words))
        return [F.pmod(F.xxhash64(F.lit(self.number), F.lit(i), key), bits) for i in range(self.hashes)]

    def passes(self, key: Column) -> Column:
        # One text constant, which Spark turns into an array once while planning.
        words = F.split(F.lit(" ".join(map(str, self.words))), " ").cast("array<bigint>")
        found = F.lit(True)
        for place in self.places(key):
            word = F.get(words, F.shiftright(place, 6).cast("int"))
            found = found & (F.getbit(word, F.pmod(place, F.lit(64)).cast("int")) == 1)
        return found


def bloom_level(keys: DataFrame, number: int, passing: float) -> Level:
    """A filter over the column `key` that lets about the share `passing` of other keys through."""
    hashes = max(1, round(-math.log2(passing)))
    empty = Level(number, [0] * math.ceil(max(1, keys.count()) * hashes / math.log(2) / 64), hashes)
    places = keys.select(F.explode(F.array(*empty.places(F.col("key")))).alias("place"))
    bit = F.expr("shiftleft(1L, cast(pmod(place, 64) as int))")
    filled = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
    for row in filled:
        empty.words[row["word"]] = row["bits"]
    return empty


class Cascade(NamedTuple):
    """Exact membership of the listed keys among all keys that the cascade was built over."""

    levels: list[Level]

    def contains(self, key: Column) -> Column:
        found = F.lit(False)
        for level in reversed(self.levels):
            found = level.passes(key) & ~found
        return found


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """Cascade for the keys `listed` among all keys of `universe`, both with one column `key`.

    Repeated keys count once. An empty list gives a cascade that contains nothing. The universe is
    read twice and never shuffled, but for the few keys that pass the first level.
    """
    listed = written(listed.where("key is not null").distinct())
    n_listed = listed.count()
    if not n_listed:
        return Cascade([])
    n_keys = universe.agg(F.approx_count_distinct("key")).first()[0]
    levels = [bloom_level(listed, 1, min(PASSING, n_listed * math.sqrt(0.5) / max(1, n_keys)))]
    passing = universe.where(levels[0].passes(F.col("key"))).distinct()
    marked = passing.withColumn("listed", F.lit(0)).unionByName(listed.withColumn("listed", F.lit(1)))
    wrong = written(marked.groupBy("key").agg(F.max("listed").alias("listed")).where("listed = 0").select("key"))
    encoded = listed
    while not wrong.isEmpty():
        levels.append(bloom_level(wrong, len(levels) + 1, PASSING))
        encoded, wrong = wrong, written(encoded.where(levels[-1].passes(F.col("key"))))
    return Cascade(levels)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without `://`."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def rule_keys(host: Column, path: Column, labels: list[int], lengths: list[int]) -> Column:
    """The keys under which a rule for this URL can be listed.

    `labels` holds the numbers of host labels and `lengths` the path lengths that rules have.
    """
    parts = F.split(host, "\\.")
    fitting = F.filter(F.array(*map(F.lit, labels)), lambda n: n <= F.size(parts))
    hosts = F.transform(fitting, lambda n: F.array_join(F.slice(parts, -n, n), "."))
    reached = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path))
    paths = F.transform(reached, lambda n: F.substring(path, 1, n))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def word_keys(host: Column) -> Column:
    """The words of a host, as keys."""
    return F.transform(F.split(host, "[.-]"), lambda word: F.concat(F.lit(WORD_MARK), word))


def judge_urls(pages: DataFrame, rules: DataFrame, blocked_words: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """Per page: page_id, host, path, the `rule` that decides (or null) and the `verdict`, allow or block.

    `rules` has the columns rule (a host, then a path or none, such as `example.com/shop/`) and action
    (allow or block). A rule fits its host and all subdomains where the path starts with the rule's. The
    longest fitting rule decides; of equally long ones, that with the longer host. A rule listed with
    both actions allows. Where none fits, a host with a blocked word is blocked and any other allowed.

    A null URL or one without `://` has an empty host and path. Repeated pages stay repeated, other
    columns are ignored, null rules count for nothing, and an empty table gives an empty result.
    """
    rules = written(rules.where("rule is not null").select("rule", "action"))
    host_labels = F.size(F.split(F.split_part("rule", F.lit("/"), F.lit(1)), "\\."))
    path_length = F.length("rule") - F.length(F.split_part("rule", F.lit("/"), F.lit(1)))
    # Both lists are bounded by the longest rule.
    shapes = rules.agg(F.sort_array(F.collect_set(host_labels)), F.sort_array(F.collect_set(path_length))).first()
    labels, lengths = (list(shape) or [1] for shape in shapes)

    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    words = rules.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(WORD_MARK + word) for word in blocked_words]).cast("array<string>")).alias("key")
    )
    listed = rules.select(F.col("rule").alias("key")).unionByName(words)
    keys = F.concat(rule_keys(F.col("host"), F.col("path"), labels, lengths), word_keys(F.col("host")))
    cascade = build_cascade(listed, split.select(F.explode(keys).alias("key")))
    allowing = build_cascade(rules.where("action = 'allow'").select(F.col("rule").alias("key")), listed)

    fitting = F.filter(rule_keys(F.col("host"), F.col("path"), labels, lengths), cascade.contains)
    ranked = F.transform(
        fitting, lambda key: F.struct(F.length(key), F.length(F.split_part(key, F.lit("/"), F.lit(1))), key.alias("rule"))
    )
    judged = split.withColumn("rule", F.array_max(ranked)["rule"])
    spam = F.exists(word_keys(F.col("host")), cascade.contains)
    allowed = F.when(F.col("rule").isNull(), ~spam).otherwise(allowing.contains(F.col("rule")))
    return judged.withColumn("verdict", F.when(allowed, "allow").otherwise("block"))
