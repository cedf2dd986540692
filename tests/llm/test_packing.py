import math
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorlake.llm.attribution import section_tokens
from sensorlake.llm.packing import pack, plan_sequences
from sensorlake.llm.tokens import ChunkEncoder, read_tokenizer

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Invented texts: odd spacing, signs, accents in both forms, special-token strings.
TEXTS = ["The cat's hat, isn't IT?", "", "  \n\t ", "été été", "İstanbul. ΣΣ", "a\x1cb c",
         "x<|endoftext|>y", "12 345,6", "word " * 3000, "naïve café !!", "THE!! EN!! ́x 'S 'll"]


def test_cached_encoding_equals_the_tokenizer():
    plain, cached = Tokenizer.from_file(TOKENIZER), ChunkEncoder(read_tokenizer(TOKENIZER))
    for text in TEXTS * 2:
        want = plain.encode(text, add_special_tokens=False)
        assert np.frombuffer(cached.ids(text), "<u4").tolist() == want.ids
        assert [tuple(x) for x in cached.spans(text).tolist()] == want.offsets


def test_plan_fills_every_place_once_and_wastes_little():
    rng = random.Random(3)
    counts = {n: rng.randint(1, 40) for n in rng.sample(range(1, 101), 60)} | {5: 5000}
    plan = plan_sequences(counts, 100)
    used = {}
    for length, n in counts.items():
        sequence, offset = plan.place(np.full(n, length), np.arange(n))
        for s, o in zip(sequence.tolist(), offset.tolist()):
            used.setdefault(s, []).append((o, length))
    assert len(used) == plan.sequences
    for pieces in used.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(x for _, x in pieces[:i]) for i in range(len(pieces))]
        assert sum(x for _, x in pieces) <= 100
    assert plan.sequences <= 1.01 * math.ceil(sum(k * v for k, v in counts.items()) / 100)


def test_smallest_piece_gives_way_to_a_tighter_pair():
    assert plan_sequences({6: 1, 3: 1, 2: 2}, 10).sequences == 2
    assert plan_sequences({7: 1, 2: 1}, 10).sequences == 1
    sequence, _ = plan_sequences({60: 1, 30: 1, 25: 1, 15: 1}, 100).place(np.array([60, 25, 15]), np.zeros(3, int))
    assert len(set(sequence.tolist())) == 1


@pytest.mark.parametrize("rows", [[], [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (3, None, "x"), (3, None, "x")]])
def test_pieces_join_up_to_the_documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    out = pack(docs, TOKENIZER, capacity=64).collect()
    tokenizer, documents = Tokenizer.from_file(TOKENIZER), {}
    want = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for _, t, _ in rows)
    for r in out:
        assert r["length"] == len(r["ids"]) // 4 <= 64
        documents.setdefault(r["doc_id"], {}).setdefault(r["piece"], []).append(np.frombuffer(r["ids"], "<u4").tolist())
    got = [[i for p in sorted(d) for i in d[p][0]] for k, d in documents.items() if k != 3]
    got += documents.get(3, {}).get(0, [])
    assert sorted(got) == want
    sequences = {}
    for r in out:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert all(o == sum(n for _, n in sorted(s)[:i]) for s in sequences.values() for i, (o, _) in enumerate(sorted(s)))


def test_large_ids_beside_missing_ones_stay_exact(spark):
    docs = spark.createDataFrame([(None, "a"), (2 ** 53 + 1, "b c")], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in pack(docs, TOKENIZER).collect()} == {None, 2 ** 53 + 1}
    assert {r["doc_id"] for r in section_tokens(docs, TOKENIZER).collect()} == {None, 2 ** 53 + 1}
