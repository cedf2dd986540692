"""Near-duplicate texts by SimHash fingerprints, searched in vantage-point trees.

Fingerprints of 64 bits are alike when at most a few bits differ.  Distances of whole
fingerprints to a vantage point lie too close together to prune by.  So each third of the
bits gets a tree of its own: if two fingerprints differ in at most 4 bits, some third
differs in at most 1, and there the triangle bound cuts sharply.  A tree's upper part,
grown from a sample, deals all fingerprints into shards; those near a boundary go to both
sides.  Each shard grows its own tree down to small leaves, whose fingerprints are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.components import components
from sensorlake.llm.decontamination import free_name
from sensorlake.llm.shingles import SEED, shingle_hashes, words_of
from sensorlake.llm.staging import stage

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Bit ranges (shift, width) that get a tree each.
THIRDS = ((0, 21), (21, 21), (42, 22))
LEAF = 256
#: Fingerprints that a shard should hold, how many of them the sample has, and the sample's bound.
SHARD, SAMPLED, MAX_SAMPLE = 20_000, 64, 200_000

def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if more than half of the shingles' hashes have it; no words give zero."""
    hashes = shingle_hashes(words_of(text), shingle_words)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def hashed(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints of a text column, the 64 bits as a signed long."""

    @F.pandas_udf("long")
    def each(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return each(text)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint of every row."""
    return docs.select("doc_id", hashed("text", shingle_words).alias("fingerprint"))


def _third(values: np.ndarray, third: int) -> np.ndarray:
    shift, width = THIRDS[third]
    return (values >> np.uint64(shift)) & np.uint64((1 << width) - 1)


def _split(part: np.ndarray, rng: np.random.Generator, slack: int) -> tuple[int, int] | None:
    """A vantage point and the radius that best halves the values; None if they can't be parted."""
    for vantage in rng.choice(part, min(4, len(part))).tolist():
        distance = np.bitwise_count(part ^ np.uint64(vantage))
        for radius in (int(np.median(distance)), int(np.median(distance)) - 1):
            if 0 < (distance > radius - slack).sum() < len(part) and 0 < (distance <= radius).sum() < len(part):
                return vantage, radius
    return None


def _sides(part: np.ndarray, vantage: int, radius: int, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Inside and outside.  Two values within ``slack`` of each other meet on at least one side."""
    distance = np.bitwise_count(part ^ np.uint64(vantage))
    return np.flatnonzero(distance <= radius), np.flatnonzero(distance > radius - slack)


def grow(part: np.ndarray, leaf: int, slack: int, rng: np.random.Generator):
    """A tree as nested tuples (vantage, radius, inside, outside); leaves are None."""
    split = _split(part, rng, slack) if len(part) > leaf else None
    if split is None:
        return None
    return (*split, *(grow(part[side], leaf, slack, rng) for side in _sides(part, *split, slack)))


def route(tree, part: np.ndarray, slack: int, rows: np.ndarray, path: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """Leaf numbers, and the rows that belong to or border on each."""
    if tree is None or not len(rows):
        yield path, rows
        return
    vantage, radius, *below = tree
    for side, (child, mine) in enumerate(zip(below, _sides(part[rows], vantage, radius, slack))):
        yield from route(child, part, slack, rows[mine], 2 * path + side)


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` points reaches over the links."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        np.minimum.at(new, b, root[a])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near(values: np.ndarray, third: int, max_bits: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values within ``max_bits`` of each other whose third is near enough,
    as stars: at most one link for each value and leaf, however many are alike."""
    slack, part = max_bits // len(THIRDS), _third(values, third)
    out: list[tuple[np.ndarray, np.ndarray]] = []
    for _, rows in route(grow(part, LEAF, slack, rng), part, slack, np.arange(len(values))):
        mine, root = values[rows], np.arange(len(rows))
        step = max(1, (1 << 21) // max(len(rows), 1))
        for at in range(0, len(rows), step):
            a, b = np.nonzero(np.bitwise_count(mine[at:at + step, None] ^ mine) <= max_bits)
            if len(a) > len(mine[at:at + step]):
                root = _roots(len(rows), np.concatenate([np.arange(len(rows)), a + at]), np.concatenate([root, b]))
        linked = np.flatnonzero(root != np.arange(len(rows)))
        out.append((mine[linked], mine[root[linked]]))
    a, b = (np.concatenate(x) for x in zip(*out))
    return a.view(np.int64), b.view(np.int64)


def links(values: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints in ``values`` at ``max_bits`` or fewer."""
    spark, slack = values.sparkSession, max_bits // len(THIRDS)
    shards = values.count() / SHARD
    fraction = min(1.0, min(SAMPLED * shards, MAX_SAMPLE) / max(shards * SHARD, 1))
    sample = values.sample(fraction, SEED).collect() if shards > 1 else []
    points = np.array([r[0] for r in sample], np.int64).view(np.uint64)
    rng = np.random.default_rng(SEED)
    leaf = max(SAMPLED, len(points) // max(int(shards), 1))
    trees = spark.sparkContext.broadcast([grow(_third(points, t), leaf, slack, rng) for t in range(len(THIRDS))])

    def deal(batches):
        for batch in batches:
            own = batch["fingerprint"].to_numpy()
            for third, tree in enumerate(trees.value):
                part = _third(own.view(np.uint64), third)
                for shard, rows in route(tree, part, slack, np.arange(len(own))):
                    yield pd.DataFrame({"third": third, "shard": shard, "fingerprint": own[rows]})

    def search(key, shard):
        a, b = near(shard["fingerprint"].to_numpy().view(np.uint64), int(key[0]), max_bits, np.random.default_rng(SEED))
        return pd.DataFrame({"a": a, "b": b})

    return values.mapInPandas(deal, "third int, shard long, fingerprint long") \
        .groupBy("third", "shard").applyInPandas(search, "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """doc_id, fingerprint, ``root`` (a number of the component) and component_id of every row."""
    marked = stage(fingerprints(docs, shingle_words), "fingerprints")
    # Copies meet as one fingerprint before any comparison.
    distinct = stage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    root = components(links(distinct.select("fingerprint"), max_bits))
    reached = distinct.join(root.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = reached.groupBy("root").agg(F.min("first").alias("component_id"))
    by_fingerprint = reached.join(lowest, "root").select("fingerprint", "root", "component_id")
    return marked.join(by_fingerprint, "fingerprint").select("doc_id", "fingerprint", "root", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id that near-duplicate links reach.

    One row for each row of ``docs``, repeated ones too; other columns are ignored.  Null and empty
    texts have fingerprint zero and are linked like others.  Rows without a doc_id take part in links;
    where no row of a component has an id, its component_id is null.
    """
    return _grouped(docs, shingle_words, max_bits).drop("root")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without near-duplicates: of each component the document with the smallest id stays.

    Rows that repeat an id with like texts are one document and give one row.  Where an id stands on different texts,
    each is judged by its own component.  A row without an id can't be told from others and stays.
    """
    found = _grouped(docs, shingle_words, max_bits).where(F.col("doc_id").isNotNull())
    first = F.col("doc_id") == F.col("component_id")
    ids = stage(found.groupBy("doc_id").agg(F.max(first).alias("stays"), (F.min("fingerprint") != F.max("fingerprint")).alias("several"))
                .where("several or not stays"), "judged")
    kept = docs.where(F.col("doc_id").isNotNull()).join(ids, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id"]) \
        .unionByName(docs.where(F.col("doc_id").isNull()))
    shared = ids.where("several and stays").select("doc_id")
    if shared.isEmpty():
        return kept
    own = free_name(docs, "fingerprint")
    chosen = found.where(first).join(shared, "doc_id").groupBy("doc_id", "root").agg(F.min("fingerprint").alias(own))
    texts = docs.join(shared, "doc_id", "left_semi").withColumn(own, hashed("text", shingle_words)) \
        .dropDuplicates(["doc_id", own])
    return kept.unionByName(texts.join(chosen, ["doc_id", own], "left_semi").select(*docs.columns))
