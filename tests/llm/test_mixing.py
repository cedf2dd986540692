"""Mixes of sources: targets, what each document gives, and the order of the mix."""

import os
import re
from collections import Counter

import pytest

from sensorlake.llm import mixing, queries


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Share by weight, then reshare what full sources can't take."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    out, left, free = {}, share * sum(sizes.values()), set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if most * sizes[s] < level * weight[s]}
        if not full:
            return out | {s: level * weight[s] for s in free}
        out |= {s: most * sizes[s] for s in full}
        left, free = left - sum(most * sizes[s] for s in full), free - full
    return out


def check(rows, texts_by_source, **options):
    sizes = {s: sum(texts) for s, texts in texts_by_source.items()}
    want, taken = targets(sizes, **options), Counter()
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= options.get("most", 2) * r["size"]
    assert all(abs(taken[s] - want[s]) <= 0.5 + 1e-6 for s in sizes)


def test_mix_of_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()
    sources = {}
    for r in docs:
        sources.setdefault(r["source"], []).append(len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")))
    out = queries.mixed_documents(spark, sf0001).collect()
    assert len(out) == len(docs)
    source_of = {r["doc_id"]: r["source"] for r in docs}
    check([r.asDict() | {"source": source_of[r["doc_id"]]} for r in out], sources)
    assert sorted(out) == sorted(queries.mixed_documents(spark, sf0001).collect())


def test_pieces_fill_the_mix_evenly(spark):
    # Made-up sources: a large one, one too small for its weight, empty texts, rows without an id or source, repeated rows.
    rows = [(i, "big", "w " * (i % 50 + 1), 0) for i in range(400)] + [(1000 + i, "small", "w " * 7, 0) for i in range(10)]
    rows += [(None, None, "a b c" * 40, 0)] * 20 + [(5000, "void", None, 0), (5001, "void", " ", 0), (5002, "big", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, slot int")
    out = mixing.mix(docs, (1, 2, 1, 5), 2.0, 3, block_words=16).collect()
    sources = {}
    for _, source, text, _ in rows:
        sources.setdefault(source, []).append(len((text or "").split()))
    assert Counter((r["source"], r["size"]) for r in out) == Counter((s, n) for s, sizes in sources.items() for n in sizes)
    check([r.asDict() | {"taken": sum(p["length"] for p in r["pieces"])} for r in out], sources, weights=(1, 2, 1, 5), share=2.0, most=3)
    slots = {}
    for r in out:
        for p in r["pieces"]:
            assert 0 <= p["start"] and p["start"] + p["length"] <= r["size"]
            owner, words = slots.get(p["slot"], (r["source"], 0))
            assert owner == r["source"]
            slots[p["slot"]] = owner, words + p["length"]
    n = len(slots)
    assert sorted(slots) == list(range(n)) and all(words <= 16 for _, words in slots.values())
    # Every stretch of the mix holds each source about as often as the whole does.
    whole = Counter(owner for owner, _ in slots.values())
    for at in range(0, n - 60, 17):
        part = Counter(slots[i][0] for i in range(at, at + 60))
        assert all(abs(part[s] - 60 * whole[s] / n) <= 4 for s in whole)


@pytest.mark.parametrize("rows", [[], [(1, "a", None), (2, None, "")]])
def test_nothing_to_mix(spark, rows):
    out = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert len(out) == len(rows) and all(r["target"] == 0 and not r["pieces"] for r in out)
