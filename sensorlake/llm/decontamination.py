"""Find and remove passages of benchmark items in training texts.

A generalised suffix automaton holds all normalised item texts.  A document's words stream
through it; at every word it knows the longest run of words ending there that some item
contains.  Where that run reaches the window length, or is a whole shorter item, the words
it covers are overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.staging import stage

WINDOW = 10
#: Documents with a larger share of overlapping words are dropped whole.
MAX_COVERAGE = 0.5
#: Characters of item text in one automaton.  More items are split over several, and the
#: documents pass them one after the other, so memory does not grow with the benchmark.
AUTOMATON_CHARS = 2_000_000
#: Words of a text, overlapping ones, first and end word of each overlapping span, ids of the items found.
OVERLAP = "struct<n_words:long,n_hit:long,low:array<long>,high:array<long>,items:array<string>>"

#: Lower-cases A-Z; digits, letters and all bytes beyond ASCII make words, the rest separates them.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


class SuffixAutomaton:
    """All runs of words of the items, with the items that hold each run of window length."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.next, self.link, self.length = [{}], [-1], [0]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self.shortest = min((min(len(w), window) for _, w in items if w), default=window)
        self.owners: dict[int, set] = {}
        self.whole: dict[int, list[tuple[int, str | None]]] = {}
        for item, words in items:
            if 0 < len(words) < window:
                self.whole.setdefault(self._state(words), []).append((len(words), item))
            for _, state, length in self._walk(words):
                if length >= window:
                    self.owners.setdefault(self._window_state(state), set()).add(item)

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._clone(last, word, known)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            fits = self.length[known] == self.length[last] + 1
            self.link[new] = known if fits else self._clone(last, word, known)
        return new

    def _add(self, length: int, following: dict, link: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _clone(self, state: int, word: bytes, known: int) -> int:
        clone = self._add(self.length[state] + 1, dict(self.next[known]), self.link[known])
        self.link[known] = clone
        while state >= 0 and self.next[state].get(word) == known:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _state(self, words: list[bytes]) -> int:
        state = 0
        for word in words:
            state = self.next[state][word]
        return state

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _walk(self, words: list[bytes]):
        """Position, state and length of the longest known run that ends at each word."""
        state = length = 0
        for at, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield at, state, length

    def overlap(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged spans of overlapping words, and the items found."""
        spans, items = [], set()
        known = np.fromiter(map(self.next[0].__contains__, words), bool, len(words))
        edges = np.flatnonzero(np.diff(known, prepend=False, append=False))
        for low, high in edges.reshape(-1, 2).tolist():
            if high - low < self.shortest:
                continue
            for at, state, length in self._walk(words[low:high]):
                reach = 0
                if length >= self.window:
                    reach = self.window
                    items |= self.owners[self._window_state(state)]
                while self.whole and state > 0:
                    for size, item in self.whole.get(state, ()):
                        if size <= length:
                            reach = max(reach, size)
                            items.add(item)
                    state = self.link[state]
                if reach:
                    spans.append((low + at + 1 - reach, low + at + 1))
        return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for low, high in sorted(spans):
        if out and low <= out[-1][1]:
            out[-1] = (out[-1][0], max(high, out[-1][1]))
        else:
            out.append((low, high))
    return out


def _automata(items: DataFrame, id_col: str, text_col: str):
    """The items as (id, words), in parts of bounded size."""
    rows = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).dropna(subset="text")
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-chars // AUTOMATON_CHARS) or 1
    for part in range(parts):
        mine = rows.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
        yield [(r["id"], words_of(r["text"])) for r in mine.distinct().collect()]


def free_name(df: DataFrame, name: str) -> str:
    while name in df.columns:
        name += "_"
    return name


def with_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> tuple[DataFrame, str]:
    """Add a struct column (its name comes second) with n_words, n_hit, the first and end word of
    each overlapping span, and the ids of the items found, as sorted strings.

    ``items`` needs item_id and text, ``docs`` needs text.  A null or empty text has no words; items
    without words match nothing; items without an id count as overlap but aren't listed.  No row is
    added or lost, repeated ones included.
    """
    name = free_name(docs, "_overlap")
    marked = docs.withColumn(name, F.lit(None).cast(OVERLAP))
    for part, items_of_part in enumerate(_automata(items, "item_id", "text")):
        if part:
            marked = stage(marked, "overlap")
        shared = docs.sparkSession.sparkContext.broadcast(items_of_part)

        found = _finder(shared, window)
        marked = marked.withColumn(name, found("text", f"{name}.low", f"{name}.high", f"{name}.items"))
    return marked, name


def _finder(shared: Broadcast, window: int):
    @F.pandas_udf(OVERLAP)
    def found(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        automaton = SuffixAutomaton(shared.value, window)
        for batch in batches:
            yield pd.DataFrame([_joined(automaton, *row) for row in zip(*batch)],
                               columns=["n_words", "n_hit", "low", "high", "items"])

    return found


def _joined(automaton: SuffixAutomaton, text, low, high, items) -> tuple:
    """A text's overlap with one automaton's items, joined to what earlier automata found."""
    words = words_of(text)
    spans, ids = automaton.overlap(words)
    if low is not None:
        spans, ids = merged([*spans, *zip(low, high)]), ids | set(items)
    return len(words), sum(b - a for a, b in spans), [a for a, _ in spans], [b for _, b in spans], sorted(ids - {None})


def _without(text: str, low: list[int], high: list[int]) -> str:
    data = text.encode()
    at = [m.span() for m in re.finditer(rb"[^ ]+", data.translate(_NORMAL))]
    kept, end = [], 0
    for a, b in zip(low, high):
        kept.append(data[end:at[a][0]])
        end = at[b - 1][1]
    return b"".join([*kept, data[end:]]).decode()


def remove_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                   max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` with overlapping spans cut from ``text``; mostly overlapping documents are dropped.

    Rows without overlap stay exactly as they are, null texts too.  Cutting can bring words together
    that overlap again; passes repeat until none is left.
    """
    @F.pandas_udf("string")
    def cut(text: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
        return pd.Series([_without(*row) for row in zip(text, low, high)])

    clean = []
    while True:
        marked, name = with_overlap(docs, items, window)
        marked = stage(marked, "decontaminated")
        n_hit = F.col(f"{name}.n_hit")
        clean.append(marked.where(n_hit == 0).select(*docs.columns))
        hit = marked.where((n_hit > 0) & (n_hit <= max_coverage * F.col(f"{name}.n_words")))
        if hit.isEmpty():
            return reduce(DataFrame.union, clean)
        docs = hit.withColumn("text", cut("text", f"{name}.low", f"{name}.high")).select(*docs.columns)
