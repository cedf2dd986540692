"""Pack tokenised documents into training sequences of fixed capacity.

Best-two-fit: a sequence is filled greedily with the longest pieces that fit; then its
smallest piece gives way to two unpacked ones when those fill the widened gap more tightly.

Only lengths matter to the packing, and there are at most ``capacity`` different ones.
So the plan is made from the number of pieces of each length, as patterns with a repeat
count; its size depends on the capacity and not on the corpus.  Pieces then take the
places reserved for their length by rank, spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.staging import stage
from sensorlake.llm.tokens import encoder, read_tokenizer

CAPACITY = 4096
END_ID = 1
#: Pieces handed to Spark at a time.
BATCH_PIECES = 1000


def tokenise(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``capacity`` ids: doc_id, piece, start, length, ids (little-endian unsigned 32-bit).

    Each document is its token ids and then ``end_id``; only longer ones are cut.  A null text
    counts as empty and gives one piece that holds the end id alone.  Repeated rows and null ids
    pass through as rows of their own; other columns of ``docs`` are ignored.
    """
    tokenizer_json, end = read_tokenizer(tokenizer_file), np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_json).ids
        for batch in batches:
            out = []

            def rows() -> pa.RecordBatch:
                row, *columns = zip(*out)
                types = [pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                # Ids stay as Arrow holds them: large ones next to a null would lose digits in a data frame.
                return pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row)), *map(pa.array, columns, types)],
                                                  ["doc_id", "piece", "start", "length", "ids"])

            for row, text in enumerate(batch["text"].to_pylist()):
                ids = encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    out.append((row, piece, at // 4, len(part) // 4, part))
                    if len(out) == BATCH_PIECES:
                        yield rows()
                        out.clear()
            if out:
                yield rows()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.col("doc_id"), F.col("text")).mapInArrow(
        cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


@dataclass
class Plan:
    """Places by piece length.  Run i serves the pieces of ``length[i]`` from rank ``first[i]`` on:
    ``each[i]`` of them side by side from ``offset[i]`` in every sequence from ``sequence[i]`` on."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    each: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and ranks among equal lengths."""
        run = np.empty(len(length), np.int64)
        for size in np.unique(length):
            low, high = np.searchsorted(self.length, [size, size + 1])
            mine = length == size
            run[mine] = low + np.searchsorted(self.first[low:high], rank[mine], "right") - 1
        nth = rank - self.first[run]
        return self.sequence[run] + nth // self.each[run], self.offset[run] + nth % self.each[run] * length


def _tighter_pair(free: np.ndarray, target: int, smallest: int) -> tuple[int, int] | None:
    """Two available lengths whose sum is the largest up to ``target``, if it exceeds ``smallest``."""
    up_to = np.maximum.accumulate(np.where(free > 0, np.arange(len(free)), 0))
    one = np.flatnonzero(free[:target])
    two = up_to[np.minimum(one, target - one)]
    twice = (two == one) & (free[one] < 2)
    two[twice] = up_to[one[twice] - 1]
    total = np.where(two > 0, one + two, 0)
    if not len(one) or total.max() <= smallest:
        return None
    best = int(total.argmax())
    return int(one[best]), int(two[best])


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Plan for ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    placed, runs, sequences = np.zeros_like(left), [], 0
    while left.any():
        free, pattern, gap = left.copy(), {}, capacity
        while gap and len(fits := np.flatnonzero(free[:gap + 1])):
            length = int(fits[-1])
            n = int(min(gap // length, free[length]))
            pattern[length] = pattern.get(length, 0) + n
            free[length] -= n
            gap -= n * length
        if gap and (pair := _tighter_pair(free, gap + min(pattern), min(pattern))):
            smallest = min(pattern)
            pattern[smallest] -= 1
            for length in pair:
                pattern[length] = pattern.get(length, 0) + 1
            pattern = {length: n for length, n in pattern.items() if n}
        repeat, offset = min(int(left[length]) // n for length, n in pattern.items()), 0
        for length, n in pattern.items():
            runs.append((length, placed[length], sequences, n, offset))
            placed[length] += n * repeat
            left[length] -= n * repeat
            offset += n * length
        sequences += repeat
    columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    return Plan(*columns, sequences=sequences)


def place(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    All other columns are carried along.  An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A length that many pieces share is ranked in several lanes, so no task gets all of them.
    stored = stage(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces") \
        .withColumn("_lane", F.pmod(F.xxhash64("_row"), F.lit(lanes)))
    by_lane = stored.groupBy("length", "_lane").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r["length"]: r["n"] for r in by_lane.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_sequences(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_lane.select("length", "_lane", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    in_lane = Window.partitionBy("length", "_lane").orderBy("_row")
    ranked = stored.withColumn("_rank", F.row_number().over(in_lane) - 1).join(offsets, ["length", "_lane"])

    @F.pandas_udf("sequence_id long, offset long")
    def places(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.value.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return ranked.withColumn("_place", places("length", F.col("_rank") + F.col("_before"))) \
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Documents as packed pieces with their ids and places."""
    return place(tokenise(docs, tokenizer_file, capacity, end_id), capacity)
