"""Token groups of two tokenizers against encoding each text as a whole."""

import os
from bisect import bisect_left
from collections import Counter
from functools import reduce
from hashlib import sha256
from operator import add

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from sensorlake.llm import alignment, queries

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def whole_groups(a, b, text):
    """Groups and linked pairs of a text encoded in one go, or None if it has no tokens."""
    if not text:
        return None
    ids = a.encode(" " + text, add_special_tokens=False).ids
    letters = alignment._byte_letters()
    sides = [[(i, bytes(letters[c] for c in a.id_to_token(i))) for i in ids],
             [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]]
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
        return None
    ends = []
    for side in sides:
        at, own = 0, {}
        for i, x in side:
            at += len(x)
            own[at] = i
        ends.append(own)
    cuts = sorted(ends[0].keys() & ends[1].keys())
    sides_by_cut = [[[] for _ in cuts] for _ in ends]
    for groups, own in zip(sides_by_cut, ends):
        for end, i in own.items():
            groups[bisect_left(cuts, end)].append(str(i))
    groups = ["|".join(map(",".join, sides)) for sides in zip(*sides_by_cut)]
    return ";".join(groups), [(ends[0][c], ends[1][c]) for c in cuts], len(sides[0]), len(sides[1])


def expected(rows):
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    assert ByteLevel().decode([a.id_to_token(a.encode(" é").ids[0])]) == " é"
    found = [(i, whole_groups(a, b, text)) for i, text in rows]
    counts = Counter(pair for _, f in found if f for pair in f[1])
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    return sorted((str(i), f[2], f[3], len(f[1]), len(f[1]), sum(counts[p] == best[p[1]] for p in f[1]), sum(counts[p] for p in f[1]),
                   sha256(f[0].encode()).hexdigest()) if f else (str(i), 0, 0, 0, 0, 0, 0, "") for i, f in found)


def result(df):
    return sorted((str(r[0]), *r[1:]) for r in df.collect())


def test_alignment_of_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").collect()
    assert result(queries.aligned_tokens(spark, sf0001)) == expected(docs)


@pytest.mark.parametrize("chunk", [7, 100, alignment.CHUNK])
def test_long_texts_are_put_together_again(spark, monkeypatch, chunk):
    monkeypatch.setattr(alignment, "FAN_IN", 3)
    # Made-up texts: odd spacing, special tokens, signs that a tokenizer changes, no white space, none at all.
    texts = ["The cats' hats, 12 345,6!", "  two  spaces \n\n and\r\n lines;\r\n", "\tx\x0b \x1c y\x85z\xa0 q　 w ", "<|endoftext|> <s> <0x41> </s>\0",
             "a▁b then more text", None, "", " ", "\n", "日本語の文章。" * 40, "naïve café é 🙂👍🏽 " * 30, "word " * 300, "x" * 400 + " y", "'S 'll 've\n\n\nend"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id"), (3, texts[0]), (3, texts[0]), (2**53 + 1, "large id")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")
    assert result(alignment.align(docs, *FILES, chunk=chunk)) == expected(rows)
    assert alignment.align(docs.limit(0), *FILES).count() == 0


@given(st.lists(st.integers(1, 4), max_size=12), st.lists(st.integers(1, 4), max_size=12), st.lists(st.integers(0, 50), max_size=4), st.integers(0, 3))
def test_fragments_join_in_any_order(sizes_a, sizes_b, cuts, middle):
    a, b = ([(i, sum(sizes[:i + 1])) for i in range(len(sizes))] for sizes in (sizes_a, sizes_b))
    bounds = [0, *sorted(cuts), 100]

    def fragment(low, high):
        return alignment.fragment(*[np.array([x[i] for x in side if low < x[1] <= high], int) for side in (a, b) for i in (0, 1)])[0]

    parts, whole = [fragment(low, high) for low, high in zip(bounds, bounds[1:])], fragment(0, 100)
    assert reduce(add, parts) == whole
    middle = min(middle, len(parts))
    assert reduce(add, parts[:middle], alignment.Fragment()) + reduce(add, parts[middle:], alignment.Fragment()) == whole
