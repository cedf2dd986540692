"""Document fingerprints that tell how much of one text another contains.

A threshold-scaled sketch keeps every shingle hash below a fixed fraction of the hash range.  Sketches
grow with their texts, so a short text can be found inside a very long one, and the sketch of joined
texts is the union of theirs.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.shingles import shingle_hashes, words_of

SHINGLE_WORDS = 5
#: One hash in 2 ** FRACTION_BITS is kept.
FRACTION_BITS = 2
#: Marks the sketch of a text without any hash that low: it holds the lowest one.
LOWEST = "~"
#: Bytes of text in a run of documents that one task compares, about.
RUN_BYTES = 256_000_000
#: Stands for a missing doc_id, so that missing ones come first.
NO_ID = -(1 << 63)


def sketch(text: str | None) -> np.ndarray:
    """The low hashes, sorted and cut to 32 bits; of a text that has none, its lowest hash alone.  No words, no hash."""
    hashes = np.unique(shingle_hashes(words_of(text), SHINGLE_WORDS))
    low = hashes[hashes < np.uint64(1 << (64 - FRACTION_BITS))]
    if len(low):
        return low >> np.uint64(32 - FRACTION_BITS)
    return (hashes[:1] & np.uint64(0xFFFFFFFF)) | np.uint64(1 << 32)


def to_text(hashes: np.ndarray) -> str:
    mark = LOWEST if len(hashes) and hashes[-1] >> np.uint64(32) else ""
    return mark + base64.b64encode((hashes & np.uint64(0xFFFFFFFF)).astype("<u4").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    hashes = np.frombuffer(base64.b64decode(fingerprint.removeprefix(LOWEST)), "<u4").astype(np.uint64)
    return hashes | np.uint64(1 << 32) if fingerprint.startswith(LOWEST) else hashes


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of both texts together."""
    both = np.union1d(a, b)
    low = both[both < np.uint64(1 << 32)]
    return low if len(low) else both[:1]


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other has; texts without words are equal."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def _cuts(ids: DataFrame, runs: int) -> list[tuple[int, int]]:
    """Places (doc_id, spread) that cut the rows into about equal runs.  An id that fills several runs is cut by ``spread``."""
    wanted = Counter(map(int, ids.approxQuantile("doc_id", [i / runs for i in range(1, runs)], 0.1 / runs) or []))
    return sorted((doc_id, round((i / n - 0.5) * 2**64)) for doc_id, n in wanted.items() for i in range(n))


def with_next(docs: DataFrame) -> DataFrame:
    """doc_id and text, dealt into runs of consecutive ids (column run) and sorted; every run ends with
    a copy (column copy is true) of the document after it.  After the last run comes the first document.

    Rows without an id come first.  Rows with the same id follow each other in an order set by where they were read, so
    that any number of them can be dealt over many runs; ``docs`` must therefore be a stored table, which reads alike each time.
    """
    ids = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                      F.xxhash64(F.monotonically_increasing_id()).alias("spread"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // RUN_BYTES)
    cuts = _cuts(ids, runs)

    @F.pandas_udf("long")
    def run_of(doc_id: pd.Series, spread: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(cuts, place) for place in zip(doc_id.tolist(), spread.tolist())], dtype="int64")

    # One row for each run.
    first = sorted((r["run"], tuple(r["first"])) for r in ids.withColumn("run", run_of("doc_id", "spread"))
                   .groupBy("run").agg(F.min(F.struct("doc_id", "spread")).alias("first")).collect())
    before = {place: first[i - 1][0] for i, (_, place) in enumerate(first)}

    @F.pandas_udf("array<long>")
    def runs_of(doc_id: pd.Series, spread: pd.Series) -> pd.Series:
        places = zip(doc_id.tolist(), spread.tolist())
        return pd.Series([[bisect_right(cuts, place), *([before[place]] if place in before else [])] for place in places])

    return ids.select("*", F.posexplode(runs_of("doc_id", "spread")).alias("copy", "run")) \
        .repartition(runs, "run").sortWithinPartitions("run", "copy", "doc_id", "spread") \
        .select("run", (F.col("copy") == 1).alias("copy"), "doc_id", "text")


def half_replaced(text: str, following: str) -> str:
    """``text`` with its last half of characters replaced by the first as many of ``following``."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def neighbour_fingerprints(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint, that of its text with the last half replaced by the start of the
    next document, and its likeness to both the edited text and the next document.

    One row for each row of ``docs``; null texts count as empty; other columns are ignored.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            out = []
            for run, copy, doc_id, text in zip(batch["run"], batch["copy"], batch["doc_id"], batch["text"]):
                if last is not None and last[0] != run:
                    last = None
                if copy and last is None:
                    continue
                own = sketch(text)
                if last is not None:
                    _, last_id, before, hashes = last
                    edited = half_replaced(before, text)
                    changed = sketch(edited)
                    out.append((last_id, len(before), hashlib.sha256(edited.encode()).hexdigest(), to_text(hashes),
                                to_text(changed), containment(hashes, changed), containment(hashes, own)))
                last = None if copy else (run, doc_id, text, own)
            yield pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                             "near_edited", "near_next"])

    return with_next(docs).mapInPandas(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double").withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
