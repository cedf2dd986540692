"""Align the tokens of two tokenizers over the same texts.

Where a token of each ends at the same byte, the text is cut: between two cuts lies a group of tokens of both.  Long
texts are cut into chunks that different tasks encode.  A chunk gives a :class:`Fragment`: what comes before its first
cut is open to the left, what follows its last cut is open to the right, and the groups between are closed.
Fragments join associatively, so a tree of tasks puts a long text together again.

Tokens that end together are linked, and a pair of ids counts for as often as it is linked in all texts.  Counts of
frequent pairs are asked for once for each block of texts, not for each text.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sensorlake.llm.staging import stage

#: Characters of a chunk.  A run without white space is never cut.
CHUNK = 1 << 16
#: Fragments that one task joins at a time.
FAN_IN = 16
#: Links of a block of texts, counted once for each text and pair.
BLOCK_LINKS = 1 << 20
#: Ids of the second tokenizer in a pair's code.
PAIR = 1 << 32
#: How the byte-level tokenizer splits a text before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CUT = re.compile(r"\S(?=[ \n])")


class Fragment(NamedTuple):
    """``first``: tokens up to the first cut; ``closed``: groups between first and last cut, None without a cut;
    ``last``: tokens behind the last cut.  Tokens are written ``a1,a2|b1``, groups joined by semicolons."""

    first: str = "|"
    closed: str | None = None
    last: str = "|"

    def __add__(self, other: Fragment) -> Fragment:
        if self.closed is None:
            return Fragment(_side_by_side(self.first, other.first), other.closed, other.last)
        if other.closed is None:
            return Fragment(self.first, self.closed, _side_by_side(self.last, other.first))
        middle = _side_by_side(self.last, other.first)
        return Fragment(self.first, ";".join(filter(None, (self.closed, middle, other.closed))), other.last)

    def groups(self) -> str:
        """All groups of a whole text."""
        return ";".join(x for x in (self.first, self.closed, self.last) if x and x != "|")


def _side_by_side(x: str, y: str) -> str:
    return "|".join(",".join(filter(None, ids)) for ids in zip(x.split("|"), y.split("|")))


def fragment(a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray) -> tuple[Fragment, np.ndarray]:
    """The fragment of two runs of tokens, given as ids and the bytes at which they end, and the linked pairs of ids."""
    _, cut_a, cut_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
    links = a[cut_a].astype(np.int64) * PAIR + b[cut_b]
    rest = "|".join(",".join(map(str, ids[(cut[-1] + 1 if len(cut) else 0):].tolist())) for ids, cut in ((a, cut_a), (b, cut_b)))
    if not len(links):
        return Fragment(rest), links
    # Each token's place among all written tokens: behind both sides of earlier groups, and the second side behind the first.
    n_a, n_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
    at_a = np.arange(cut_a[-1] + 1) + np.repeat(np.cumsum(n_b) - n_b, n_a)
    at_b = np.arange(cut_b[-1] + 1) + np.repeat(np.cumsum(n_a), n_b)
    size = 1 << int(max(a.max(), b.max())).bit_length()
    written = np.empty(len(at_a) + len(at_b), np.int64)
    written[at_a], written[at_b] = a[:len(at_a)], b[:len(at_b)]
    written[at_a[cut_a]] += size
    written[at_b[cut_b]] += 2 * size
    first, _, closed = "".join(_written_ids(size)[written].tolist())[:-1].partition(";")
    return Fragment(first, closed, rest), links


@functools.cache
def _written_ids(size: int) -> np.ndarray:
    """All ids with the sign behind them: a comma, the end of a group's first side, or its end."""
    return np.array([f"{i}{sign}" for sign in ",|;" for i in range(size)], object)


class Aligned(NamedTuple):
    fragment: Fragment
    links: np.ndarray
    n_a: int
    n_b: int


class Aligner:
    """Encodes texts with both tokenizers."""

    def __init__(self, byte_file: str, piece_file: str):
        with open(byte_file, encoding="utf-8") as file:
            model = json.load(file)["model"]
        letters, vocabulary = _byte_letters(), model["vocab"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("ids of the byte-level tokenizer don't follow its merges")
        # Entries with other signs, and those that no merge makes, are special tokens; in a text they are plain text.
        made = {*merged, *(i for t, i in vocabulary.items() if len(t) == 1)}
        ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items() if i in made}
        self.a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes = np.zeros(max(made) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        #: Whether no piece reaches over a space or line break from the word before, so that texts can be cut there.
        self.can_cut = not any(re.search("[^▁]▁|\n", p) for p in pieces)

    def comparable(self, text: str) -> bool:
        """Whether the second tokenizer keeps the text as it is."""
        return "▁" not in text and self.b.normalize(text) == "▁" + text.replace(" ", "▁")

    def __call__(self, text: str) -> Aligned | None:
        """Tokens of a text or chunk that begins with white space; None if the second tokenizer changes it."""
        a = np.array(self.a.encode_ordinary(text))
        # The second tokenizer puts a space before what it encodes, but not before nothing.
        b = [self.b.piece_to_id("▁")] if text == " " else self.b.encode(text[1:] if text[0] == " " else text)[text[0] != " ":]
        if "▁" in text or b"".join([self.b_bytes[i] for i in b]) != text.encode():
            return None
        b = np.array(b)
        return Aligned(*fragment(a, np.cumsum(self.a_sizes[a]), b, np.cumsum(self.b_sizes[b])), len(a), len(b))


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable Latin-1 signs for themselves, others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + n): b for n, b in enumerate(others)}


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(*files: str) -> Aligner:
    """This worker's aligner for two tokenizer files, which every machine has under the same path."""
    if files not in _aligners:
        _aligners.clear()
        _aligners[files] = Aligner(*files)
    return _aligners[files]


def chunks(text: str, size: int = CHUNK) -> list[str]:
    """The text in parts of about ``size`` characters, each but the first from a space or line break behind a word on."""
    out, at = [], 0
    while len(text) - at > size and (cut := CUT.search(text, at + size - 1)):
        out.append(text[at:cut.end()])
        at = cut.end()
    return [*out, text[at:]]


def _chunk_rows(batches: Iterator[pa.RecordBatch], files: tuple[str, str], size: int) -> Iterator[pa.RecordBatch]:
    """Rows of long texts as rows of their chunks."""
    known = aligner(*files)
    for batch in batches:
        for at in range(len(batch)):
            row, text = batch.slice(at, 1), " " + batch["text"][at].as_py()
            parts = chunks(text, size) if known.can_cut and known.comparable(text[1:]) else [text]
            same = row.take(pa.array([0] * len(parts)))
            yield pa.RecordBatch.from_arrays(
                [same["row"], same["doc_id"], pa.array(range(len(parts)), pa.int32()), pa.array([len(parts)] * len(parts), pa.int32()), pa.array(parts)],
                ["row", "doc_id", "part", "parts", "text"])


def _encode_rows(batches: Iterator[pa.RecordBatch], files: tuple[str, str]) -> Iterator[pa.RecordBatch]:
    """Chunks with their tokens' numbers, groups (only the digest for whole texts) and linked pairs."""
    align, block, links = aligner(*files), TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        out = []
        for text, parts in zip(batch["text"].to_pylist(), batch["parts"].to_pylist()):
            found = align(text) if text != " " or parts > 1 else None
            if found is None:
                out.append((0, 0, 0, "", "", None, "", b"", b"", block))
                continue
            pairs, counts = np.unique(found.links, return_counts=True)
            whole = (hashlib.sha256(found.fragment.groups().encode()).hexdigest(), "", "", "")
            out.append((found.n_a, found.n_b, len(found.links), *(whole if parts == 1 else ("", *found.fragment)), pairs.tobytes(), counts.astype("<i4").tobytes(), block))
            links += len(pairs)
            if links >= BLOCK_LINKS:
                block, links = block + 1, 0
        types = [pa.int64()] * 3 + [pa.string()] * 4 + [pa.binary()] * 2 + [pa.int64()]
        columns = list(zip(*out)) or [[]] * len(types)
        yield pa.RecordBatch.from_arrays(
            [batch[c] for c in ("row", "doc_id", "part", "parts")] + [pa.array(c, t) for c, t in zip(columns, types)],
            ["row", "doc_id", "part", "parts", "n_a", "n_b", "n_groups", "digest", "first", "closed", "last", "pairs", "counts", "block"])


def encode(docs: DataFrame, byte_file: str, piece_file: str, chunk: int = CHUNK) -> DataFrame:
    """One row for each chunk of each text.  Rows of long texts are dealt over the cluster before they are encoded."""
    files, id_type = (byte_file, piece_file), docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long, one = F.length("text") > chunk, F.lit(1)
    short = texts.where(~is_long).select((F.col("row") * 2).alias("row"), "doc_id", F.lit(0).alias("part"), one.alias("parts"),
                                         F.concat(F.lit(" "), "text").alias("text"))
    cut = texts.where(is_long).select((F.col("row") * 2 + 1).alias("row"), "doc_id", "text").mapInArrow(
        lambda batches: _chunk_rows(batches, files, chunk), f"row long, doc_id {id_type}, part int, parts int, text string")
    return short.union(cut.repartition("row", "part")).mapInArrow(
        lambda batches: _encode_rows(batches, files),
        f"row long, doc_id {id_type}, part int, parts int, n_a long, n_b long, n_groups long, digest string, "
        "first string, closed string, last string, pairs binary, counts binary, block long")


def joined(fragments: DataFrame, parts: int) -> DataFrame:
    """row and the digest of its groups, from the fragments of texts with at most ``parts`` of them."""
    def join(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        whole = Fragment(rows["first"].iloc[0], rows["closed"].iloc[0], rows["last"].iloc[0])
        for other in rows[["first", "closed", "last"]].iloc[1:].itertuples(index=False):
            whole += Fragment(*other)
        return pd.DataFrame([(rows["row"].iloc[0], rows["part"].iloc[0] // FAN_IN, *whole)], columns=["row", "part", *Fragment._fields])

    while parts > 1:
        fragments = fragments.groupBy("row", F.expr(f"part div {FAN_IN}").alias("next")) \
            .applyInPandas(join, "row long, part int, first string, closed string, last string")
        parts = -(-parts // FAN_IN)
    whole = F.udf(lambda *f: hashlib.sha256(Fragment(*f).groups().encode()).hexdigest(), useArrow=True)
    return fragments.select("row", whole("first", "closed", "last").alias("digest"))


def pair_counts(chunks_: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs of ids by block of texts, and over all texts: ``pair``, ``total`` and whether no other pair with the
    same second id is linked more often (``best``)."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch["block"].to_numpy()
            for block in np.unique(blocks):
                own = pa.array(np.flatnonzero(blocks == block))
                pairs = np.frombuffer(b"".join(batch["pairs"].take(own).to_pylist()), "<i8")
                counts = np.frombuffer(b"".join(batch["counts"].take(own).to_pylist()), "<i4")
                distinct, where = np.unique(pairs, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(distinct), block)), pa.array(distinct), pa.array(np.bincount(where, counts, len(distinct)).astype(np.int64))],
                    ["block", "pair", "n"])

    by_block = stage(chunks_.select("block", "pairs", "counts").mapInArrow(add_up, "block long, pair long, n long")
                     .groupBy("block", "pair").agg(F.sum("n").alias("n")), "pairs")
    totals = by_block.groupBy("pair").agg(F.sum("n").alias("total"))
    same = Window.partitionBy(F.col("pair") % PAIR)
    return by_block, totals.withColumn("best", F.col("total") == F.max("total").over(same))


def align(docs: DataFrame, byte_file: str, piece_file: str, chunk: int = CHUNK) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256 of every row.

    The first tokenizer is a byte-level one and gets each text behind a space; the second has pieces with byte fallback and
    adds that space itself.  ``n_best`` counts the links whose pair is the most frequent one of its second id, ties included;
    ``count_sum`` adds up how often the links' pairs are linked in all texts.  Null and empty texts, and those that a tokenizer
    changes, have no tokens: numbers are zero and the digest is empty.  Repeated rows and rows without an id are texts of
    their own; other columns are ignored.
    """
    stored = stage(encode(docs, byte_file, piece_file, chunk), "aligned")
    by_block, totals = pair_counts(stored)

    def look_up(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        known = known.sort_values("pair")
        sizes = texts["counts"].map(len).to_numpy() // 4
        at = np.searchsorted(known["pair"].to_numpy(), np.frombuffer(b"".join(texts["pairs"]), "<i8"))
        n = np.frombuffer(b"".join(texts["counts"]), "<i4").astype(np.int64)
        ends = np.cumsum(sizes)

        def by_text(values: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(values)])
            return sums[ends] - sums[ends - sizes]

        return pd.DataFrame({"row": texts["row"], "part": texts["part"], "n_best": by_text(n * known["best"].to_numpy()[at]),
                             "count_sum": by_text(n * known["total"].to_numpy()[at])})

    linked = stored.where("n_groups > 0").select("row", "part", "pairs", "counts", "block").groupBy("block").cogroup(
        by_block.select("block", "pair").join(totals, "pair").groupBy("block")) \
        .applyInPandas(look_up, "row long, part int, n_best long, count_sum long")
    numbers = stored.select("row", "part", "parts", "doc_id", "n_a", "n_b", "n_groups", "digest").join(linked, ["row", "part"], "left")
    sums = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    whole = numbers.where("parts = 1").select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), *sums, F.col("digest").alias("groups_sha256"))
    cut = stored.where("parts > 1")
    parts = cut.agg(F.max("parts")).first()[0]
    if not parts:
        return whole
    added = numbers.where("parts > 1").groupBy("row").agg(F.first("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("n_a", "n_b", "n_groups", "n_best", "count_sum")])
    return whole.union(added.join(joined(cut.select("row", "part", "first", "closed", "last"), parts), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), *sums, F.col("digest").alias("groups_sha256")))
