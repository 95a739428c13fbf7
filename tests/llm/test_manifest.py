"""Manifest proofs against a plain tree over small rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from hoopflow.llm import manifest
from hoopflow.llm.manifest import prove_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, tree int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def expected(rows, changed):
    """(leaf, subroot, root, proof, verified) of every row."""
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    order = sorted(by_source, key=lambda name: (name is not None, (name or "").encode()))
    for own in by_source.values():
        own.sort(key=lambda row: (row[0] is not None, row[0] or 0, leaf(row, row[4])))
    trees = {name: tree([leaf(row, row[4]) for row in own]) for name, own in by_source.items()}
    top = tree([trees[name][-1][0] for name in order])
    found = []
    for name, own in by_source.items():
        for at, row in enumerate(own):
            proof, levels, place = [], trees[name], at
            for levels, place in ((trees[name], at), (top, order.index(name))):
                for nodes in levels[:-1]:
                    start = place - place % 3
                    proof += [node for i, node in enumerate(nodes[start : start + 3], start) if i != place]
                    place //= 3
            same = leaf(row, changed(row[4])) == leaf(row, row[4])
            found.append((row[0], leaf(row, row[4]), trees[name][-1][0], top[-1][0], tuple(proof), same))
    return sorted(found, key=str)


@pytest.mark.parametrize("span", [1, 2, manifest.SPAN])
def test_proofs_agree_with_a_plain_tree(spark, monkeypatch, span):
    monkeypatch.setattr(manifest, "SPAN", span)
    rows = [(i * 7 % 64, "big", "en", i, f"text {i}\n", "x", 1) for i in range(64)]
    rows += [(1, "one", None, None, None, None, None), (2**53 + 1, None, "é", 0, "", "x", 1), (None, None, "e", 0, "ü\n", "x", 1)]
    rows += [(5, "twice", "en", 1, "same", "x", 1)] * 2 + [(9, "long", "en", 1, "word " * 200_000, "x", 1), (9, "", "en", 1, "a", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    proofs = prove_documents(docs, F.replace("text", F.lit("\n"), F.lit(""))).collect()
    found = sorted([(r.doc_id, r.leaf, r.subroot, r.root, tuple(r.proof), r.verified) for r in proofs], key=str)
    assert found == expected(rows, lambda text: text and text.replace("\n", ""))
    assert all((r.folded_root == r.root) == r.verified for r in proofs)


def test_unchanged_documents_are_verified_and_empty_tables_give_nothing(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "a\n", "x", 1)], SCHEMA)
    assert [row.verified for row in prove_documents(docs).collect()] == [True]
    assert prove_documents(docs.limit(0)).collect() == []
