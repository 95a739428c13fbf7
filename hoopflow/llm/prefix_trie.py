"""Prefix trie of conversations: which beginnings they share, and how many words a shared cache would save.

A node stands for a distinct sequence of first turns. Its totals cover its whole subtree. To add them up,
the trie is cut into bands of BAND depths. Within a band each node sends its value to its ancestors there.
The tops of all bands form a trie of their own, a BAND-th as deep, which is added up the same way. Its
totals then go to the nodes above each top, within one band. So a node is sent to BAND ancestors at most,
and the number of rounds grows with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopflow.llm.tables import attach, numbered, word_count, written

BAND = 8
# A very long conversation is read in blocks of so many turns.
BLOCK = 4096
# Conversation ids in one piece of the text that is hashed for a node.
IDS_AT_ONCE = 1000


def _node(depth: Column, sums: tuple[Column, Column]) -> Column:
    return F.md5(F.concat_ws(":", depth.cast("string"), *[total.cast("string") for total in sums]))


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth from 1: conv_id, depth, node, parent, words, last.

    The sum of hashes of (place, turn) over the first turns identifies them. Such a sum can be
    carried from block to block, so one conversation with most of the turns spreads over many tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = [F.xxhash64(F.lit(i), role, text).alias(f"turn_{i}") for i in (1, 2)]
    placed = numbered(
        written(turns.select("conv_id", "turn", *turn, word_count(text).alias("words"))),
        "conv_id",
        [F.col("turn"), F.col("turn_1"), F.col("turn_2")],
    )
    hashes = [F.xxhash64("pos", f"turn_{i}").cast("decimal(38,0)").alias(f"hash_{i}") for i in (1, 2)]
    rows = written(placed.select("conv_id", "pos", "n_group", "words", *hashes, F.floor(F.col("pos") / BLOCK).alias("block")))

    earlier = Window.partitionBy("_conv").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.where(F.col("n_group") > BLOCK).groupBy(F.col("conv_id").alias("_conv"), F.col("block").alias("_block"))
    starts = written(
        blocks.agg(F.sum("hash_1").alias("sum_1"), F.sum("hash_2").alias("sum_2")).select(
            "_conv", "_block", *[F.sum(f"sum_{i}").over(earlier).alias(f"start_{i}") for i in (1, 2)]
        )
    )
    rows = rows.join(starts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("block") == F.col("_block")), "left")
    so_far = Window.partitionBy("conv_id", "block").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    sums = [F.sum(f"hash_{i}").over(so_far) + F.coalesce(f"start_{i}", F.lit(0)) for i in (1, 2)]
    summed = rows.select("*", *[total.cast("decimal(38,0)").alias(f"total_{i}") for i, total in enumerate(sums, 1)])
    before = tuple((F.col(f"total_{i}") - F.col(f"hash_{i}")).cast("decimal(38,0)") for i in (1, 2))
    return summed.select(
        "conv_id",
        (F.col("pos") + 1).alias("depth"),
        _node(F.col("pos") + 1, (F.col("total_1"), F.col("total_2"))).alias("node"),
        _node(F.col("pos"), before).alias("parent"),
        "words",
        (F.col("pos") + 1 == F.col("n_group")).alias("last"),
    )


def subtree_totals(paths: DataFrame, own: DataFrame, deepest: int) -> DataFrame:
    """Per node the sums of `leaves` and `saved` over its subtree, itself included.

    `paths` lists the nodes of each conversation (conv_id, depth from 0, node), `own` the values of each node.
    """
    depth = F.col("depth")
    # The top of a band also closes the band above it.
    bands = F.when((depth > 0) & (depth % BAND == 0), F.array(F.floor(depth / BAND) - 1, F.floor(depth / BAND)))
    spans = paths.withColumn("band", F.explode(F.coalesce(bands, F.array(F.floor(depth / BAND)))))
    so_far = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    lines = spans.select(
        "node", (depth == (F.col("band") + 1) * BAND).alias("closing"), F.collect_list("node").over(so_far).alias("line")
    )
    lines = written(lines.groupBy("node", "closing").agg(F.any_value("line").alias("line")))

    def sent_up(senders: DataFrame, line: Column, values: DataFrame) -> DataFrame:
        sent = senders.join(values, "node").select(F.explode(line).alias("node"), "leaves", "saved")
        return sent.groupBy("node").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))

    within = written(sent_up(lines.where("not closing"), F.col("line"), own))
    if deepest < BAND:
        return within
    tops = paths.where(depth % BAND == 0).withColumn("depth", F.floor(depth / BAND))
    of_tops = subtree_totals(tops, within, deepest // BAND)
    handed = sent_up(lines.where("closing"), F.expr("slice(line, 1, size(line) - 1)"), of_tops)
    both = within.unionByName(handed).groupBy("node")
    return written(both.agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))


def id_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of its conversation ids in ascending order, comma-joined, of any number of ids.

    Pieces of the text are joined in many tasks; the last one only feeds them to the hash, in order.
    """
    piece = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    pieces = ends.groupBy("node", F.expr(f"conv_id div {IDS_AT_ONCE}").alias("part")).agg(piece)

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, hashlib.sha256()
        for batch in batches:
            done = []
            for found, ids in zip(batch["node"], batch["ids"]):
                if found == node:
                    state.update(b",")
                else:
                    done.append((node, state.hexdigest()))
                    node, state = found, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame([row for row in done if row[0] is not None], columns=["node", "ends_sha256"])
        if node is not None:
            yield pd.DataFrame({"node": [node], "ends_sha256": [state.hexdigest()]})

    dealt = pieces.repartition("node").sortWithinPartitions("node", "part")
    return dealt.select("node", "ids").mapInPandas(digest, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over all conversations, one row each.

    Columns: conv_id, the smallest conversation that starts so; depth, its number of turns; parent_conv_id;
    n_convs; n_children; n_leaves, the childless nodes in the subtree; saved_tokens, the words that need not
    be read again if every shared turn of the subtree is read once; ends_sha256, over the conversations that
    end here.

    `turns` has conv_id, turn, role and text; `conversations` may add ids (conv_id) without any turn. Turns
    stand in order of `turn`, null first, those that share one in a fixed order of their content. Null roles
    and texts count as empty, repeated rows as turns of their own. Rows with a null conv_id are one
    conversation. Other columns are ignored, and an empty table gives no rows, not even the root.
    """
    prefixes = turn_prefixes(turns)
    ids = turns.select("conv_id", F.lit(False).alias("last"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id", F.lit(True).alias("last")))
    zero = F.lit(0).cast("long")
    roots = ids.groupBy("conv_id").agg(F.min("last").alias("last")).select(
        "conv_id", zero.alias("depth"), _node(zero, (zero, zero)).alias("node"),
        F.lit(None).cast("string").alias("parent"), zero.alias("words"), "last",
    )
    paths = written(prefixes.unionByName(roots))
    nodes = written(
        paths.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"),
            F.any_value("depth").alias("depth"),
            F.any_value("parent").alias("parent"),
            F.count("*").alias("n_convs"),
            F.any_value("words").alias("words"),
        )
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", zero)))
    own = nodes.select(
        "node", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    )
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = subtree_totals(paths.select("conv_id", "depth", "node"), own, deepest)
    parents = written(nodes.where("n_children > 0").select(F.col("node").alias("_node"), F.col("conv_id").alias("parent_conv_id")))
    digests = id_digests(paths.where("last").select("node", "conv_id"))
    placed = attach(nodes, parents, {"parent": "_node"}, F.col("node"), match_nulls=False)
    return placed.join(totals, "node").join(digests, "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
