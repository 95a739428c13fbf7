"""SimHash near-duplicate groups: tiled exact comparison of 64-bit fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.llm.components import smallest_reachable
from hoopflow.llm.tables import attach, read_table, with_long_id, written

SHINGLE_WORDS = 4
RADIUS = 4
# Fingerprints per tile; a pair of tiles is compared BLOCK rows at a time.
TILE = 32_768
BLOCK = 128
HASHES_AT_ONCE = 65_536


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    last = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, last, HASHES_AT_ONCE):
        hashes = np.fromiter(
            (
                xxhash.xxh64_intdigest(b" ".join(words[i : i + shingle_words]), seed=42)
                for i in range(first, min(last, first + HASHES_AT_ONCE))
            ),
            dtype="<u8",
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = (2 * ones > last).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (64 bits as a signed long) of every row."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text, shingle_words) for text in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": prints.view(np.int64)})

    rows = docs.select(*[F.col(c).cast("string") for c in ("doc_id", "text")])
    return with_long_id(rows.mapInPandas(compute, "doc_id string, fp long"))


def tile_links(left: np.ndarray, right: np.ndarray | None, radius: int = RADIUS) -> list[tuple[int, int]]:
    """Positions (i, j) of links that connect whatever lies within `radius` bits in two tiles.

    Positions count through `left`, then `right`; without `right`, `left` is compared with itself.
    Every pair is compared, but only a spanning set of links is returned: fewer links than
    fingerprints, with the same connected groups as all close pairs.
    """
    offset, other = (0, left) if right is None else (len(left), right)
    group = np.arange(offset + len(other))
    links = []
    for first in range(0, len(left), BLOCK):
        close = np.bitwise_count(left[first : first + BLOCK, None] ^ other[None, :]) <= radius
        for row in np.flatnonzero(close.any(axis=1)):
            i = int(first + row)
            columns = np.flatnonzero(close[row]) + offset
            groups, at = np.unique(group[columns], return_index=True)
            for found, j in zip(groups, columns[at]):
                if found != group[i]:
                    group[group == found] = group[i]
                    links.append((i, int(j)))
    return links


def close_links(classes: DataFrame, radius: int = RADIUS, tile: int = TILE) -> DataFrame:
    """Links (a, b) between the `node` ids of distinct fingerprints `fp` at most `radius` bits apart.

    Fingerprints are cut into tiles of equal population count. Two fingerprints within the radius
    differ by no more than it in population count, so other pairs of tiles are never formed.
    """
    spark = classes.sparkSession
    counted = classes.select("fp", "node", F.bit_count("fp").cast("int").alias("ones"))
    # One row for each of at most 65 population counts.
    sizes = counted.groupBy("ones").agg(F.count("*").alias("n")).collect()
    parts = spark.createDataFrame([(row["ones"], -(-row["n"] // tile)) for row in sizes], "ones int, parts int")
    tiles = parts.select("ones", "parts", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
    ahead = parts.select(F.col("ones").alias("ones_b"), F.explode(F.expr("sequence(0, parts - 1)")).alias("part_b"))
    pairs = (
        tiles.withColumn("ones_b", F.explode(F.expr(f"sequence(ones, ones + {int(radius)})")))
        .join(ahead, "ones_b")
        .where("ones_b > ones or part_b >= part")
        .withColumn("pair", F.struct("ones", "part", "ones_b", "part_b"))
    )
    sides = pairs.select("pair", "ones", "part", F.lit(0).alias("side")).unionByName(
        pairs.where("ones_b > ones or part_b > part").select(
            "pair", F.col("ones_b").alias("ones"), F.col("part_b").alias("part"), F.lit(1).alias("side")
        )
    )
    placed = counted.join(parts, "ones").withColumn("part", F.expr("cast(pmod(xxhash64(fp), parts) as int)"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("side", kind="stable")
        values, nodes = rows["fp"].to_numpy().view(np.uint64), rows["node"].to_numpy()
        n_left = int((rows["side"] == 0).sum())
        links = tile_links(values[:n_left], values[n_left:] if n_left < len(values) else None, radius)
        found = np.array(links, dtype=np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]})

    return (
        placed.join(sides, ["ones", "part"])
        .select("pair", "side", "fp", "node")
        .groupBy("pair")
        .applyInPandas(compare, "a long, b long")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: doc_id, fingerprint (hex) and component_id, the smallest doc_id it reaches.

    Documents are linked when their fingerprints differ in at most `radius` bits. Null, empty and
    blank texts have fingerprint zero and are linked like any other. Repeated rows stay repeated;
    other columns are ignored; an empty table gives an empty result.
    """
    prints = written(fingerprints(docs, shingle_words))
    classes = written(prints.groupBy("fp").agg(F.min("doc_id").alias("node")))
    # Repeated doc_ids may give several fingerprints one id; the id then joins their groups.
    roots = smallest_reachable(close_links(classes, radius))
    groups = written(
        classes.join(roots, "node", "left").select(
            F.col("fp").alias("class_fp"), F.coalesce("root", "node").alias("component_id")
        )
    )
    return attach(prints, groups, {"fp": "class_fp"}, F.col("doc_id")).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest doc_id, null ids last.

    Groups are formed of texts alone, so different texts with a null or shared doc_id all stay.
    """
    # Rows are told apart by a hash of all their columns; only fully equal rows share it.
    keyed = docs.withColumn("_key", F.xxhash64(*docs.columns))
    # The key stands in for the id: pandas would round large ids beside nulls.
    prints = written(fingerprints(keyed.select(F.col("_key").alias("doc_id"), "text"), shingle_words))
    ids = keyed.select("_key", F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("id")).distinct()
    rows = written(
        prints.distinct().join(ids, F.col("doc_id") == F.col("_key")).select("fp", F.struct("id", "_key").alias("row"))
    )
    classes = written(rows.groupBy("fp").agg(F.min("row").alias("best")).withColumn("node", F.col("fp")))
    roots = written(smallest_reachable(close_links(classes, radius)))
    placed = classes.join(roots, "node", "left").select("fp", "best", F.coalesce("root", "node").alias("group"))
    chosen = placed.groupBy("group").agg(F.min("best").alias("best"))
    kept = chosen.select(F.col("best._key").alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
