"""Mix text sources to target weights.

Each source has a share of the mix by weight, but gives no text more than a set number of times.  Its documents are
shuffled and laid end to end, over again if it repeats, and cut into blocks of equally many words.  A golden-ratio
sequence deals the places of the mix to the sources: its points fall into the sources' cumulative shares, so that
every stretch of the mix, long or short, holds them close to their weights.  A source's blocks take its places in order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.ordering import lay
from sensorlake.llm.staging import stage

SEED = 42
#: Words of a block.  A mix may have some 3,000 million blocks.
BLOCK_WORDS = 1 << 16
#: Places ranked together, and places that one row is spread into at a time.
STRETCH, SPREAD = 1 << 20, 4096
WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = (math.sqrt(5) - 1) / 2


def water_level(sources: DataFrame, amount: float) -> float:
    """The level at which least(cap, level * weight) adds up to ``amount`` over all sources, or to all caps if they are less.

    Each step shares among the sources that are still open what the full ones leave.
    """
    level, full = 0.0, -1
    while True:
        is_full = F.col("cap") <= level * F.col("weight")
        row = sources.agg(F.count_if(is_full), F.sum(F.when(is_full, F.col("cap"))), F.sum(F.when(~is_full, F.col("weight")))).first()
        if row[0] == full or not row[2]:
            return level
        full, level = row[0], (amount - (row[1] or 0)) / row[2]


def shares(sizes: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """``target`` words of every source in ``sizes`` (source, source_size), and its number by name."""
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    named = lay(sizes.withColumns({"all": F.lit(0), "nameless": F.col("source").isNull()}), "all", ["nameless", "source"]).placed()
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("before") % len(weights) + 1).cast("int"))
    sources = stage(named.select("source", "source_size", F.col("before").alias("number"), weight.alias("weight"),
                                 (most * F.col("source_size")).alias("cap")), "sources")
    level = water_level(sources, share * total)
    return sources.withColumn("target", F.least(F.col("cap").cast("double"), level * F.col("weight"))) \
        .select("source", "source_size", "number", "target", F.round("target").cast("long").alias("words"))


def schedule(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Places of the mix: ``slot`` (its number in the mix), ``number`` of the source and ``block`` of its words.

    With n places, point i is i * g / n modulo 1 for a g without common divisor near n times the golden ratio.  These
    points are all n-th parts of 1, so each source gets exactly the places it needs.
    """
    needed = sources.withColumns({"slots": F.ceil(F.col("words") / block_words), "all": F.lit(0)}).where("slots > 0")
    places = needed.agg(F.sum("slots")).first()[0] or 1
    step = next(g for g in range(max(1, round(places * GOLDEN)), 2 * places + 2) if math.gcd(g, places) == 1)
    back = pow(step, -1, places) if places > 1 else 0
    # A source's share is [before, before + slots); the point that falls on a part of it tells the part's place in the mix.
    spans = lay(needed.select("number", "slots", "all"), "all", ["number"], "slots").placed()
    chunks = spans.select("number", "before", "slots", F.explode(F.expr(f"sequence(0, (slots - 1) div {SPREAD})")).alias("chunk")).repartition("number", "chunk")
    points = chunks.select("number", F.explode(F.expr(
        f"sequence(before + chunk * {SPREAD}, before + least(slots, (chunk + 1) * {SPREAD}) - 1)")).alias("point"))
    slots = stage(points.select("number", (F.col("point") * back % places).alias("slot"))
                  .withColumn("stretch", F.expr(f"slot div {STRETCH}")), "slots")
    earlier = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = slots.groupBy("number", "stretch").agg(F.count(F.lit(1)).alias("n")) \
        .select("number", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ranked"))
    inside = Window.partitionBy("number", "stretch").orderBy("slot")
    return slots.withColumn("rank", F.row_number().over(inside) - 1).join(counts, ["number", "stretch"]) \
        .select("slot", "number", (F.col("ranked") + F.col("rank")).alias("block"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
        block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """doc_id, source, size, source_size, target and ``pieces`` of every document.

    Sources by name, nameless last, weigh ``weights`` in turn and share ``share`` times all words; none gives more than
    ``most`` times its own, and what it can't take is shared among the others.  A piece is a run of a document's words
    in the mix: slot, start, length.  A document that the mix doesn't reach has none.  Null texts count as empty.
    Rows without an id and repeated rows are documents of their own; other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("shuffled"))
    line = lay(sized, "source", ["shuffled"], "size")
    sources = stage(shares(line.runs.groupBy(F.col("member").alias("source")).agg(F.max("total").alias("source_size")),
                           weights, share, most), "targets")
    runs = line.runs.join(sources, F.col("member").eqNullSafe(F.col("source"))).drop("source", "first", "total")
    placed = stage(line.placed(runs).withColumn("row", F.monotonically_increasing_id()), "placed")

    # A document's words as they lie in the source's line, once for each time that the line is gone through.
    rounds = F.expr(f"filter(transform(sequence(0, {most - 1}), r -> before + r * source_size), a -> a < words)")
    spans = placed.where("size > 0").select("row", "number", "size", "words", F.explode(rounds).alias("start"))
    parts = spans.select("*", F.explode(F.expr(f"sequence(start div {block_words}, (least(start + size, words) - 1) div {block_words})")).alias("block"))
    low = F.greatest("start", F.col("block") * block_words)
    high = F.least(F.col("start") + F.col("size"), "words", (F.col("block") + 1) * block_words)
    pieces = parts.join(schedule(sources, block_words), ["number", "block"]) \
        .groupBy("row").agg(F.array_sort(F.collect_list(F.struct("slot", (low - F.col("start")).alias("start"), (high - low).alias("length")))).alias("pieces"))
    none = F.array().cast("array<struct<slot:bigint,start:bigint,length:bigint>>")
    return placed.join(pieces, "row", "left").select("doc_id", "source", "size", "source_size", "target",
                                                     F.coalesce("pieces", none).alias("pieces"))
