"""Merkle manifests against a plain statement of the tree."""

import os
import random
import zlib
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sensorlake.llm import merkle, queries


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes, fanout):
    """Root of some digests, and for each the digests left and right of it by level."""
    proofs, own = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for i in run:
                for leaf in own[i]:
                    proofs[leaf].append(("".join(nodes[j] for j in run if j < i), "".join(nodes[j] for j in run if j > i)))
        own = [[leaf for i in run for leaf in own[i]] for run in runs]
        nodes = [h(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], proofs


def expected(rows, fanout=2):
    """(group, leaf) rows with subroot, root and proof."""
    groups = {}
    for group, key, leaf in rows:
        groups.setdefault(group, []).append(((key is not None, key or 0), leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf for _, leaf in sorted(groups[g])], fanout) for g in names}
    root, tops = climb([trees[g][0] for g in names], fanout)
    return sorted((str(g), leaf, trees[g][0], root, tuple(proof + top)) for g, top in zip(names, tops)
                  for (_, leaf), proof in zip(sorted(groups[g]), trees[g][1]))


@pytest.mark.parametrize("fanout, block", [(2, 1024), (2, 4), (3, 9), (5, 4)])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    rng = random.Random(fanout)
    # Made-up groups of very unequal size, a nameless one among them; some rows repeat or have no key.
    rows = [(g, rng.choice([None, i, i]), h(str(i))) for g, n in (("b", 70), (None, 9), ("é", 1), ("a", 2), ("", 3)) for i in range(n)]
    rows += rows[:3]
    table = spark.createDataFrame([(*r, "x") for r in rows], "lang string, doc_id long, leaf string, tree string")
    out = merkle.with_proofs(table.drop("tree"), "lang", ["doc_id"], fanout)
    got = sorted((str(r["lang"]), r["leaf"], r["subroot"], r["root"], tuple((p["left"], p["right"]) for p in r["proof"])) for r in out.collect())
    assert got == expected(rows, fanout)
    assert out.where(merkle.fold(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()
    assert not out.where(merkle.fold(F.sha2("leaf", 256), F.col("proof")) == F.col("root")).count()


def test_an_empty_table_has_no_tree(spark):
    assert merkle.with_proofs(spark.createDataFrame([], "lang string, doc_id long, leaf string"), "lang", ["doc_id"]).count() == 0


def test_manifest_of_documents(spark, sf0001):
    docs = {r["doc_id"]: r for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    leaf = {i: leaf_of(i, r["source"], r["lang"], r["n_chars"], r["text"]) for i, r in docs.items()}
    want = {leaf: (sub, root, proof) for _, leaf, sub, root, proof in expected([(r["lang"], i, leaf[i]) for i, r in docs.items()])}
    out = queries.document_manifest(spark, sf0001).collect()
    assert sorted(r["doc_id"] for r in out) == sorted(docs)
    for r in out:
        sub, root, proof = want[leaf[r["doc_id"]]]
        assert (r["leaf"], r["subroot"], r["root"]) == (leaf[r["doc_id"]], sub, root)
        assert r["proof_sha256"] == h(*[left + right for left, right in proof])
        d, changed = docs[r["doc_id"]], zlib.crc32(str(r["doc_id"]).encode()) % 7 == 0 and docs[r["doc_id"]]["n_chars"] is not None
        node = leaf_of(r["doc_id"], d["source"], d["lang"], d["n_chars"] + changed if changed else d["n_chars"], d["text"])
        for left, right in proof:
            node = h(left, node, right)
        assert r["folded_root"] == node and r["verified"] == (not changed)
