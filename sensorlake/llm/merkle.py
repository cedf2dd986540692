"""Merkle trees over a table, with every row's proof.

The rows of each group form a tree, and the groups' roots, in order, one more.  A row's place, written in
base ``fanout``, names its slot at each level.  Conditional aggregates over the rows below a parent spread its
children into ``fanout`` columns: joined, they are hashed to the parent; without the row's own slot, they are the
siblings that its proof needs.

One shuffle serves many levels: a block of up to :data:`BLOCK` leaves lies in one partition, sorted by slots, and
only its root goes on to the next storey.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.ordering import lay
from sensorlake.llm.staging import stage

#: Most leaves of a block.
BLOCK = 1024
#: A proof: for each level, from the leaf up, the digests left and right of the own one, joined.
PROOF = "array<struct<left:string,right:string>>"


def digest(*columns: Column) -> Column:
    """Digest of some values: each as its length in UTF-8, a colon and its text; null as a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda own, level: F.sha2(F.concat(level["left"], own, level["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof, joined from the leaf up."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")


def _trees(leaves: DataFrame, group: str, order: list[str], fanout: int) -> DataFrame:
    """Leaves with their ``tree``, ``place`` and the tree's ``height``."""
    powers = [fanout ** k for k in range(63) if fanout ** k < 1 << 62]
    height = reduce(Column.__add__, [(F.col("total") > p).cast("int") for p in powers])
    return lay(leaves, group, order).placed().withColumnsRenamed({"first": "tree", "before": "place"}) \
        .withColumn("height", height).drop("total")


def _climb(nodes: DataFrame, height: int, fanout: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``proof`` and what ``finish`` tells of the trees, given their roots.

    ``nodes`` has ``tree``, ``place``, ``height`` (levels still above it) and ``node``, its digest.
    """
    if height <= 0:
        return finish(nodes)
    levels = max(k for k in range(1, 11) if k == 1 or fanout ** k <= BLOCK)
    rows = nodes.withColumns({"block": F.expr(f"place div {fanout ** levels}"), "own": F.col("node"), "proof": F.array().cast(PROOF)}) \
        .withColumns({f"slot{k}": F.expr(f"place div {fanout ** k} % {fanout}") for k in range(levels)}) \
        .repartition("tree", "block")
    for k in range(levels):
        # The slots above this level tell parents apart.  Each level's keys begin with the next one's, so rows are sorted once.
        parent = Window.partitionBy("tree", "block", *[f"slot{j}" for j in range(levels - 1, k, -1)])
        rows = rows.withColumns({f"child{i}": F.coalesce(F.max(F.when(F.col(f"slot{k}") == i, F.col("own"))).over(parent), F.lit(""))
                                 for i in range(fanout)})
        left, right = (F.concat(*[F.when(other, F.col(f"child{i}")).otherwise("") for i, other in enumerate(side)])
                       for side in ([F.col(f"slot{k}") > i for i in range(fanout)], [F.col(f"slot{k}") < i for i in range(fanout)]))
        inside = F.col("height") > k
        level = F.array(F.struct(left.alias("left"), right.alias("right")))
        rows = rows.withColumns({
            "proof": F.when(inside, F.concat("proof", level)).otherwise(F.col("proof")),
            "own": F.when(inside, F.sha2(F.concat(*[f"child{i}" for i in range(fanout)]), 256)).otherwise(F.col("own"))}) \
            .drop(*[f"child{i}" for i in range(fanout)])
    rows = stage(rows.drop(*[f"slot{k}" for k in range(levels)]), "storey")
    roots = rows.where(F.col("place") % fanout ** levels == 0).select(
        "tree", F.col("block").alias("place"), (F.col("height") - levels).alias("height"), F.col("own").alias("node"))
    above = _climb(roots, height - levels, fanout, finish).drop("height", "node") \
        .withColumnsRenamed({"place": "block", "proof": "above"})
    return rows.drop("own").join(above, ["tree", "block"]).withColumn("proof", F.concat("proof", "above")).drop("block", "above")


def _highest(nodes: DataFrame) -> int:
    return nodes.agg(F.max("height")).first()[0] or 0


def with_proofs(leaves: DataFrame, group: str, order: list[str], fanout: int = 2) -> DataFrame:
    """Add ``subroot`` (of the row's group), ``root`` and ``proof`` to rows that have their digest in ``leaf``.

    Leaves ascend by ``order`` and then by digest within their group, nulls first; groups ascend in the same way, and
    rows without one form a group.  While a tree has several nodes, every ``fanout`` consecutive ones become their
    digest; the last run may have fewer.  Repeated rows are leaves of their own.  An empty table gives an empty result.
    """
    def join_groups(subroots: DataFrame) -> DataFrame:
        tops = _trees(subroots.select(F.lit(0).alias("all"), F.col("tree").alias("member_tree"), "node"), "all", ["member_tree"], fanout)
        done = _climb(tops, _highest(tops), fanout, lambda top: top.withColumns({"root": F.col("node"), "proof": F.array().cast(PROOF)}))
        return subroots.withColumnRenamed("node", "subroot").join(done.select(F.col("member_tree").alias("tree"), "root", "proof"), "tree")

    forest = _trees(leaves.withColumn("node", F.col("leaf")), group, [*order, "leaf"], fanout)
    return _climb(forest, _highest(forest), fanout, join_groups).select(*leaves.columns, "subroot", "root", "proof")
