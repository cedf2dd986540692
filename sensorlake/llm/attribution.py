"""How many tokens each section of a document costs.

A document is encoded once as a whole, as in training.  Its tokens' character spans are then joined to
the sections' spans.  A token that crosses a boundary counts for one section, chosen by a rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorlake.llm.tokens import encoder, read_tokenizer

RULES = ("first", "last", "most")


def attribute(tokens: np.ndarray, ends: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens in each section.

    ``tokens`` has the start and end character of each token; sections follow each other without gaps and
    section i ends at ``ends[i]``.  ``rule``: the section that holds the token's first character, its last
    one, or the most of it (of equals the earlier one).
    """
    last = len(ends) - 1

    def holding(at: np.ndarray) -> np.ndarray:
        return np.minimum(np.searchsorted(ends, at, "right"), last)

    final = np.maximum(tokens[:, 1] - 1, tokens[:, 0])
    own = holding(final if rule == "last" else tokens[:, 0])
    if rule == "most":
        high = holding(final)
        for i in np.flatnonzero(own != high):
            inside = np.clip(ends[own[i]:high[i] + 1], *tokens[i])
            own[i] += int(np.argmax(np.diff(inside, prepend=tokens[i, 0])))
    return np.bincount(own, minlength=len(ends))


def line_ends(text: str) -> np.ndarray:
    """Ends of a text's lines, each with its line break.  An empty text is one empty line."""
    return np.cumsum([len(line) for line in text.splitlines(keepends=True)] or [0])


def section_tokens(docs: DataFrame, tokenizer_file: str, rule: str = "first", ends=line_ends) -> DataFrame:
    """doc_id, section (from 0), start, end, n_tokens for every section of every document.

    ``ends`` gives the sections of a text.  A null text counts as empty and has one empty section; repeated
    rows give repeated results; other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    tokenizer_json = read_tokenizer(tokenizer_file)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = encoder(tokenizer_json).spans
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                own = [(end := ends(t or ""), attribute(spans(t or ""), end, rule)) for t in part["text"].to_pylist()]
                sizes = [len(end) for end, _ in own]
                columns = [np.concatenate([np.arange(n, dtype=np.int32) for n in sizes]),
                           np.concatenate([np.concatenate([[0], end[:-1]]) for end, _ in own]),
                           np.concatenate([end for end, _ in own]), np.concatenate([n for _, n in own])]
                # Ids stay as Arrow holds them: large ones next to a null would lose digits in a data frame.
                ids = part["doc_id"].take(pa.array(np.repeat(np.arange(len(own)), sizes)))
                yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns)], ["doc_id", "section", "start", "end", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {id_type}, section int, start long, end long, n_tokens long")
