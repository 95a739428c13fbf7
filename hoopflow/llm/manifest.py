"""Merkle manifest: one root hash for a dataset, and a proof for each document that it belongs to it.

Each source has a tree over its documents in order of doc_id, and the sources' roots have a tree of their
own. Every three consecutive nodes are hashed into one, so a proof holds about two hashes a level.

Leaves are handled in partitions of consecutive ones. A partition derives all hashes below its own top
from its leaves. What its proofs need besides is the same for all of them: the neighbours of the top and
of the nodes above it. It works out the places of these few nodes, fetches them once, and expands the
proof of each of its documents from them.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopflow.llm.tables import numbered, written

FANOUT = 3
# Levels that one partition spans: 3 ** 8 leaves.
SPAN = 8


def hashed(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def parents(nodes: list[str]) -> list[str]:
    """The next level: a hash for every three consecutive nodes, the last run being shorter if need be."""
    return [hashed("".join(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)]


def height(size: int) -> int:
    """Levels between `size` nodes and their root."""
    levels = 0
    while size > 1:
        size = -(-size // FANOUT)
        levels += 1
    return levels


def leaf_hash(*values: Column) -> Column:
    """SHA-256 of the values, each written as its byte count, a colon and its text, or `-` for null."""
    texts = [value.cast("string") for value in values]
    sized = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*sized), 256)


def interior_nodes(nodes: DataFrame, tops_only: bool = False) -> DataFrame:
    """The nodes that up to SPAN levels above `nodes` hold: tree, n, level, pos, hash.

    `nodes` is one level of each tree, with `n`, the tree's number of nodes at that level, and `pos` from 0.
    With `tops_only`, just the highest of the new levels is returned.
    """

    def climb(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        level, pos, size = int(rows["level"].iloc[0]), int(rows["pos"].iloc[0]), int(rows["n"].iloc[0])
        hashes, found = list(rows["hash"]), []
        steps = min(SPAN, height(size))
        for step in range(1, steps + 1):
            hashes, pos, size = parents(hashes), pos // FANOUT, -(-size // FANOUT)
            if step == steps or not tops_only:
                found += [(rows["tree"].iloc[0], size, level + step, pos + i, h) for i, h in enumerate(hashes)]
        return pd.DataFrame(found, columns=["tree", "n", "level", "pos", "hash"])

    part = F.floor(F.col("pos") / FANOUT**SPAN).alias("part")
    return nodes.groupBy("tree", part).applyInPandas(climb, "tree string, n long, level int, pos long, hash string")


def with_levels_above(nodes: DataFrame) -> DataFrame:
    """`nodes` and everything above them, up to each tree's root."""
    nodes = written(nodes)
    found = nodes
    while not nodes.where("n > 1").isEmpty():
        above = written(interior_nodes(nodes.where("n > 1")))
        found = found.unionByName(above)
        highest = above.groupBy(F.col("tree").alias("_tree")).agg(F.max("level").alias("_level"))
        nodes = written(
            above.join(highest, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("level") == F.col("_level"))).select(
                *nodes.columns
            )
        )
    return found


def neighbours(places: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes that proofs from `places` need, one row a place: tree, pos, `above` (level, pos, hash).

    `places` holds nodes (tree, n, level, pos). Above each, the other members of its run are needed at
    every level up to the root. Their places are worked out first, then all are fetched in one join.
    """
    steps = F.expr(f"sequence(0, cast(ceil(log({FANOUT}, greatest(n, 1))) as int) + 1)")
    scale = F.pow(F.lit(float(FANOUT)), F.col("step")).cast("long")
    wanted = (
        places.select("tree", "pos", "level", "n", F.explode(steps).alias("step"))
        .withColumn("own", F.floor(F.col("pos") / scale))
        .withColumn("size", F.ceil(F.col("n") / scale))
        .withColumn("first", F.col("own") - F.col("own") % FANOUT)
        .withColumn("at", F.explode(F.expr(f"sequence(first, first + {FANOUT - 1})")))
        .where("at <> own and at < size")
        .select(F.col("tree").alias("_tree"), F.col("pos").alias("_pos"), (F.col("level") + F.col("step")).alias("_level"), "at")
    )
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("level") == F.col("_level")) & (F.col("pos") == F.col("at"))
    fetched = wanted.join(nodes.select("tree", "level", "pos", "hash"), same)
    return fetched.groupBy(F.col("_tree").alias("tree"), F.col("_pos").alias("pos")).agg(
        F.sort_array(F.collect_list(F.struct("level", "at", "hash"))).alias("above")
    )


def fold(leaf: str, place: int, size: int, siblings: list[str]) -> tuple[str, int]:
    """The root that follows from a leaf at `place` of `size` and its siblings; also how many of them were used."""
    used = 0
    while size > 1:
        before = place % FANOUT
        run = min(FANOUT, size - place + before)
        own = siblings[used : used + run - 1]
        leaf = hashed("".join([*own[:before], leaf, *own[before:]]))
        used, place, size = used + run - 1, place // FANOUT, -(-size // FANOUT)
    return leaf, used


def expand_proofs(leaves: pd.DataFrame, top: pd.DataFrame) -> pd.DataFrame:
    """Proofs of one partition's leaves, from the leaves and the nodes fetched for its top."""
    leaves = leaves.sort_values("pos")
    shared = top.iloc[0]
    size = int(leaves["n_group"].iloc[0])
    steps = min(SPAN, height(size))
    levels = [list(leaves["leaf"])]
    for _ in range(steps):
        levels.append(parents(levels[-1]))
    # From the top down, each node's siblings come before those of its parent.
    proofs = [[*shared["above"], *shared["above_source"]]]
    for nodes in reversed(levels[:-1]):
        runs = [nodes[i : i + FANOUT] for i in range(0, len(nodes), FANOUT)]
        proofs = [run[:i] + run[i + 1 :] + proofs[k] for k, run in enumerate(runs) for i in range(len(run))]
    folded = []
    for place, leaf, proof in zip(leaves["pos"], leaves["received_leaf"], proofs):
        subroot, used = fold(leaf, int(place), size, proof)
        folded.append(fold(subroot, int(shared["source_pos"]), int(shared["n_sources"]), proof[used:])[0])
    return pd.DataFrame(
        {
            "doc_id": leaves["doc_id"],
            "leaf": leaves["leaf"],
            "subroot": shared["subroot"],
            "root": shared["root"],
            "proof": proofs,
            "folded_root": folded,
        }
    )


def prove_documents(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """Per document: doc_id, leaf, subroot of its source, root, proof, folded_root and verified.

    A leaf is the hash of doc_id, source, lang, n_chars and text. `proof` lists the sibling hashes from the
    leaf to the root. `received` is the text as it stands now, by default the text itself; folded_root is
    what follows from it and the proof, and `verified` says whether that is the root.

    Documents of a source stand in order of doc_id, null first; those that share one, in order of their
    hash. Null values are told apart from empty ones, a null source is a source and comes first, repeated
    rows are leaves of their own, other columns are ignored, and an empty table gives an empty result.
    """
    found = F.col("text") if received is None else received
    fields = [F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars")]
    hashes = written(
        docs.select(
            # As text, large ids pass through pandas unchanged beside nulls.
            F.col("doc_id").cast("string").alias("doc_id"),
            F.col("source").cast("string").alias("source"),
            leaf_hash(*fields, F.col("text")).alias("leaf"),
            leaf_hash(*fields, found).alias("received_leaf"),
        )
    )
    order = [F.col("doc_id").cast("long"), F.col("leaf"), F.col("received_leaf")]
    leaves = written(numbered(hashes, "source", order))
    lowest = leaves.select(
        F.col("source").alias("tree"), F.col("n_group").alias("n"), F.lit(0).alias("level"), "pos", F.col("leaf").alias("hash")
    )
    # A source with one document has no level above it: its leaf is its top.
    tops = written(interior_nodes(lowest.where("n > 1"), tops_only=True).unionByName(lowest.where("n = 1")))
    nodes = written(with_levels_above(tops))

    subroots = nodes.where("n = 1").select(F.lit("sources").alias("tree"), "tree", "hash")
    sources = written(numbered(subroots.toDF("tree", "source", "hash"), "tree", [F.col("source")]))
    subroots = sources.select("tree", F.col("n_group").alias("n"), F.lit(0).alias("level"), "pos", "hash", "source")
    source_nodes = written(with_levels_above(subroots.drop("source")))
    root = source_nodes.where("n = 1").select("hash").first()

    def fetched(places: DataFrame, tree_nodes: DataFrame, name: str) -> DataFrame:
        above = neighbours(places, tree_nodes).toDF("_tree", "_pos", "_above")
        same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("pos") == F.col("_pos"))
        hashes = F.coalesce(F.transform("_above", lambda node: node["hash"]), F.array().cast("array<string>"))
        return places.join(above, same, "left").withColumn(name, hashes).drop("_tree", "_pos", "_above")

    of_sources = fetched(subroots, source_nodes, "above_source").select(
        F.col("source").alias("_source"),
        F.col("pos").alias("source_pos"),
        F.col("n").alias("n_sources"),
        F.col("hash").alias("subroot"),
        F.lit(root["hash"] if root else None).alias("root"),
        "above_source",
    )
    partitions = fetched(tops, nodes, "above").join(of_sources, F.col("tree").eqNullSafe(F.col("_source")))
    partitions = partitions.select(F.col("tree").alias("source"), F.col("pos").alias("part"), *of_sources.columns[1:], "above")
    placed = leaves.withColumn("part", F.floor(F.col("pos") / FANOUT**SPAN))
    proofs = (
        placed.groupBy("source", "part")
        .cogroup(partitions.groupBy("source", "part"))
        .applyInPandas(
            expand_proofs,
            "doc_id string, leaf string, subroot string, root string, proof array<string>, folded_root string",
        )
    )
    return proofs.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )
