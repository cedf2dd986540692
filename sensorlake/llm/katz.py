"""Language-model scores of whole texts by a word bigram model with Katz backoff.

Counts are discounted by Good-Turing.  What a context's seen words leave over goes to all other words in
proportion to their unigram probability, with weights that make every distribution sum to one.

The corpus is cut into blocks of some million tokens.  Each block asks the count tables for the words and
word pairs it holds, each once: the tables are partitioned by key, and a partition adds up what the blocks
have counted and answers all of them.  So neither a frequent word nor the vocabulary meets in one place.
Keys are 64-bit hashes; blocks, questions and answers travel as packed arrays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.shingles import words_of
from sensorlake.llm.staging import stage

#: Stand for the start and the end of a text; no word holds a line break.
START, END = b"\n<", b"\n>"
BLOCK_TOKENS = 2_000_000
NO_ID = -(1 << 63)
#: Characters of text for each partition of the count tables, which bounds their size.
PART_CHARS = 24_000_000
#: Counts up to this one are discounted.
DISCOUNTED = 5

ROWS = "kind string, part long, block long, docs array<long>, doc_ids binary, sizes binary, trained binary, " \
       "keys binary, values binary, owned binary"


def names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def joined(frames: list[pd.DataFrame], schema: str) -> pd.DataFrame:
    """The frames below each other; columns that one lacks are null."""
    columns = names(schema)
    return pd.concat([f.assign(**{c: None for c in columns if c not in f})[columns].astype(object) for f in frames])


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes by significance, so that the empty high ones of small numbers vanish."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def unpack(data: bytes, kind: str) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, "u8"), dtype=np.uint64)


def edges(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each partition's share of sorted keys begins and ends."""
    bounds = np.array([i * (1 << 64) // parts for i in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])


@dataclass
class Block:
    """Pieces of texts, each led by the token before it.  ``words`` numbers the tokens by ``keys``, which are sorted."""

    words: np.ndarray
    sizes: np.ndarray
    trained: np.ndarray
    keys: np.ndarray

    def pairs(self):
        """Of each scored token: its piece and position; then all distinct pairs' keys, the position of
        one case of each, and which of them each token ends."""
        piece = np.repeat(np.arange(len(self.sizes)), self.sizes)
        at = np.flatnonzero(piece[1:] == piece[:-1]) + 1
        before, own = self.keys[self.words[at - 1]], self.keys[self.words[at]]
        mixed = (before * np.uint64(0x9E3779B97F4A7C15) + own) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        keys, first, which = np.unique(mixed * np.uint64(0xD6E8FEB86659FD93), return_index=True, return_inverse=True)
        return piece[at], at, keys, first, which


def blocks(docs: DataFrame, parts: int) -> DataFrame:
    """Blocks of tokens, and what each asks of the word and pair counts while adding its own."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number, doc = TaskContext.get().partitionId() << 32, 0, 0
        ids: dict[bytes, int] = defaultdict()
        ids.default_factory = ids.__len__
        pieces, owners, doc_ids, trained, held = [], [], [], [], 0

        def close() -> pd.DataFrame:
            keys = np.array([xxhash.xxh64_intdigest(w) for w in ids], np.uint64)
            order = np.argsort(keys)
            rank = np.empty(len(keys), np.int32)
            rank[order] = np.arange(len(keys), dtype=np.int32)
            block = Block(rank[np.concatenate(pieces)], np.array([len(p) for p in pieces], np.int32),
                          np.array(trained, bool), keys[order])
            rows = [("tokens", 0, task + number, owners.copy(), pack(np.array(doc_ids, np.int64)), pack(block.sizes), pack(block.trained),
                     pack_keys(block.keys), pack(block.words), None)]
            piece, at, pair_keys, _, which = block.pairs()
            learnt = block.trained[piece]
            for kind, asked, counts in (
                    ("words", block.keys, np.bincount(block.words[at[learnt]], minlength=len(keys))),
                    ("pairs", pair_keys, np.bincount(which[learnt], minlength=len(pair_keys)))):
                cut, counts = edges(asked, parts), counts.astype(np.uint32)
                rows += [(kind, part, task + number, None, None, None, None, pack_keys(asked[a:b]), pack(counts[a:b]), None)
                         for part, (a, b) in enumerate(zip(cut, cut[1:])) if b > a]
            for store in (pieces, owners, doc_ids, trained, ids):
                store.clear()
            return pd.DataFrame(rows, columns=names(ROWS))

        for batch in batches:
            for doc_id, text, learn in zip(batch["doc_id"], batch["text"], batch["train"]):
                words, lead = [*words_of(text), END], START
                for a in range(0, len(words), BLOCK_TOKENS):
                    piece = [lead, *words[a:a + BLOCK_TOKENS]]
                    lead = piece[-1]
                    pieces.append(np.fromiter(map(ids.__getitem__, piece), np.int32, len(piece)))
                    owners.append(task + doc)
                    doc_ids.append(doc_id)
                    trained.append(bool(learn))
                    held += len(piece)
                    if held >= BLOCK_TOKENS:
                        yield close()
                        number, held = number + 1, 0
                doc += 1
        if pieces:
            yield close()

    return docs.mapInPandas(build, ROWS)


def answer(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One partition of the count tables: totals for every block that asked, which block owns each pair,
    and how many keys have each small count."""
    if key[0] == "tokens":
        return rows
    rows = rows.sort_values("block", ignore_index=True)
    asked = [unpack_keys(k) for k in rows["keys"]]
    counts = np.concatenate([unpack(v, "u4") for v in rows["values"]]).astype(np.int64)
    _, which = np.unique(np.concatenate(asked), return_inverse=True)
    totals = np.bincount(which, counts).astype(np.int64)
    holders = np.flatnonzero(counts)
    _, first = np.unique(which[holders], return_index=True)
    owned = np.zeros(len(counts), bool)
    owned[holders[first]] = True
    cut = np.cumsum([len(a) for a in asked])[:-1]
    rows["values"] = [pack(x) for x in np.split(totals[which], cut)]
    rows["owned"] = [np.packbits(x).tobytes() for x in np.split(owned, cut)]
    rows["keys"] = None
    small = np.bincount(totals[totals <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)
    sums = np.array([totals.sum(), (totals > 0).sum(), *small[1:]], np.int64)
    return joined([rows, pd.DataFrame([{"kind": "sums of " + key[0], "part": key[1], "docs": sums}])], ROWS)


@dataclass
class Counts:
    """Tokens, types, and the number of types seen once, twice, ..."""

    tokens: int
    types: int
    seen: np.ndarray

    def discounts(self) -> np.ndarray:
        """What part of a count stays, by count; the last entry holds for all larger ones."""
        n, k = np.concatenate([[0], self.seen]).astype(float), DISCOUNTED
        out = np.ones(k + 2)
        cut = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
        for r in range(1, k + 1):
            ratio = (r + 1) * n[r + 1] / (r * n[r]) if n[r] else 1.0
            turing = (ratio - cut) / (1 - cut) if cut < 1 else 1.0
            # Where a small corpus gives no sound estimate, half an occurrence is taken off.
            out[r] = turing if 0 < turing < 1 else 1 - 0.5 / r
        return out


class Model:
    """Probabilities from the two levels' counts and the number of training texts."""

    def __init__(self, words: Counts, pairs: Counts, texts: int):
        self.words, self.texts = words, texts
        self.word_part, self.pair_part = words.discounts(), pairs.discounts()
        small = np.arange(1, DISCOUNTED + 1)
        taken = (words.seen[:DISCOUNTED] * small * (1 - self.word_part[1:DISCOUNTED + 1])).sum()
        # Half an occurrence is kept free in every distribution, so none leaves nothing for new words.
        self.unknown = (taken + 0.5) / (words.tokens + 0.5)

    def unigram(self, count: np.ndarray) -> np.ndarray:
        kept = self.word_part[np.minimum(count, DISCOUNTED + 1)] * count / (self.words.tokens + 0.5)
        return np.where(count > 0, kept, self.unknown)

    def bigram(self, count: np.ndarray, context: np.ndarray) -> np.ndarray:
        return self.pair_part[np.minimum(count, DISCOUNTED + 1)] * count / (context + 0.5)

    def base(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 1) / (self.words.tokens + self.words.types + 1))


SCORES = "doc long, doc_id long, n_tokens long, n_known long, base_score double, score double"
STEPS = SCORES + ", part long, block long, keys binary, used binary, left binary, docs array<long>, at binary, times binary"


def evaluate(rows: pd.DataFrame, model: Model, parts: int) -> pd.DataFrame:
    """Scores of one block's pieces, without the backoff weights of the contexts in which a token was
    never seen.  Those contexts are listed by partition, with what the block's own pairs take from each."""
    own = rows[rows["kind"] == "tokens"].iloc[0]
    block = Block(unpack(own["values"], "i4"), unpack(own["sizes"], "i4"), unpack(own["trained"], "?"), unpack_keys(own["keys"]))
    piece, at, _, first, which = block.pairs()
    answers = {kind: rows[rows["kind"] == kind].sort_values("part") for kind in ("words", "pairs")}
    count = np.concatenate([unpack(v, "i8") for v in answers["words"]["values"]])
    totals = [unpack(v, "i8") for v in answers["pairs"]["values"]]
    pair = np.concatenate(totals)
    owned = np.concatenate([np.unpackbits(np.frombuffer(o, np.uint8), count=len(t))
                            for o, t in zip(answers["pairs"]["owned"], totals)]).astype(bool)
    context = np.where(block.keys == np.uint64(xxhash.xxh64_intdigest(START)), model.texts, count)
    word, before = block.words[at], block.words[at - 1]
    single = model.unigram(count)
    joint = model.bigram(pair, context[before[first]])
    seen = pair[which] > 0
    logs = np.log10(np.where(seen, joint[which], single[word]))
    n = len(block.sizes)
    out = [pd.DataFrame({
        "doc": pd.array(own["docs"], "Int64"), "doc_id": pd.array(unpack(own["doc_ids"], "i8"), "Int64"), "n_tokens": np.bincount(piece, minlength=n),
        "n_known": np.bincount(piece, count[word] > 0, minlength=n).astype(int),
        "base_score": np.bincount(piece, model.base(count)[word], minlength=n),
        "score": np.bincount(piece, logs, minlength=n)})]
    used = np.bincount(before[first[owned]], joint[owned], minlength=len(count))
    left = np.bincount(before[first[owned]], single[word[first[owned]]], minlength=len(count))
    open_at, times = np.unique(piece[~seen] * len(count) + before[~seen], return_counts=True)
    asked = np.unique(np.concatenate([np.flatnonzero(used), open_at % len(count)]))
    cut, place = edges(block.keys[asked], parts), np.searchsorted(asked, open_at % len(count))
    order = np.argsort(place, kind="stable")
    inside = np.searchsorted(place[order], cut)
    docs = np.asarray(own["docs"])
    for part, (a, b, c, d) in enumerate(zip(cut, cut[1:], inside, inside[1:])):
        if b > a:
            mine = order[c:d]
            out.append(pd.DataFrame([{
                "part": part, "block": own["block"], "keys": pack_keys(block.keys[asked[a:b]]), "used": pack(used[asked[a:b]]),
                "left": pack(left[asked[a:b]]), "docs": docs[open_at[mine] // len(count)],
                "at": pack((place[mine] - a).astype(np.int32)), "times": pack(times[mine].astype(np.int32))}]))
    return joined(out, STEPS)


def weigh(rows: pd.DataFrame) -> pd.DataFrame:
    """Backoff weights of one partition's contexts, multiplied out for the documents of each block that asked."""
    asked = [unpack_keys(k) for k in rows["keys"]]
    _, which = np.unique(np.concatenate(asked), return_inverse=True)
    used, left = (np.bincount(which, np.concatenate([unpack(x, "f8") for x in rows[c]])) for c in ("used", "left"))
    weight = np.log10(np.maximum(1 - used, 1e-300) / np.maximum(1 - left, 1e-300))
    starts = np.concatenate([[0], np.cumsum([len(a) for a in asked])[:-1]])
    score = [(weight[which[start + unpack(at, "i4")]] * unpack(times, "i4")).tobytes()
             for start, at, times in zip(starts, rows["at"], rows["times"])]
    return pd.DataFrame({"block": rows["block"], "docs": rows["docs"], "weights": score})


def add_up(rows: pd.DataFrame) -> pd.DataFrame:
    """What all partitions add to the score of each document of one block."""
    docs, own = np.unique(np.concatenate([np.asarray(d, np.int64) for d in rows["docs"]]), return_inverse=True)
    weights = np.concatenate([np.frombuffer(w) for w in rows["weights"]])
    return pd.DataFrame({"doc": docs, "score": np.bincount(own, weights, minlength=len(docs))})


def scores(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id long, text, train) with the model of those whose ``train`` is true.

    Gives doc_id, n_tokens, n_known (tokens that the training texts have), train_tokens, base_score (the
    add-one unigram probability) and score (the model's), as base-10 logarithms.  Null and empty texts
    consist of the end alone; a null ``train`` counts as false; repeated rows count and return repeatedly.
    Without training texts every token is unknown.
    """
    spark = docs.sparkSession
    rows = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text", F.coalesce("train", F.lit(False)).alias("train"))
    chars, texts = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0)), F.count_if("train")).first()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), chars // PART_CHARS)
    spread = F.when(F.col("kind") == "tokens", F.col("block")).otherwise(F.col("part"))
    counted = stage(blocks(rows, parts).groupBy("kind", spread.alias("to")).applyInPandas(answer, ROWS), "counts")

    def summed(kind: str) -> Counts:
        sums = counted.where(F.col("kind") == "sums of " + kind).select(F.posexplode("docs").alias("at", "value"))
        total = np.zeros(DISCOUNTED + 3, np.int64)
        for row in sums.groupBy("at").agg(F.sum("value").alias("value")).collect():
            total[row["at"]] = row["value"]
        return Counts(int(total[0]), int(total[1]), total[2:])

    model = Model(summed("words"), summed("pairs"), texts)
    evaluated = counted.where(F.col("block").isNotNull()).groupBy("block") \
        .applyInPandas(lambda block: evaluate(block, model, parts), STEPS)
    steps = stage(evaluated, "scores")
    weights = steps.where(F.col("part").isNotNull()).groupBy("part") \
        .applyInPandas(weigh, "block long, docs array<long>, weights binary") \
        .groupBy("block").applyInPandas(add_up, "doc long, score double")
    whole = steps.where(F.col("part").isNull()).select(*names(SCORES)).unionByName(weights, allowMissingColumns=True)
    return whole.groupBy("doc").agg(
        F.nullif(F.max("doc_id"), F.lit(NO_ID)).alias("doc_id"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(model.words.tokens).cast("long").alias("train_tokens"), F.sum("base_score").alias("base_score"),
        F.sum("score").alias("score")).drop("doc")
