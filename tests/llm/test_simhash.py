import random

import numpy as np
import pytest
import xxhash

from sensorlake.llm import simhash
from sensorlake.llm.components import components


def slow_fingerprint(text, k=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprint_follows_its_definition():
    rng = random.Random(2)
    for text in [None, "", "one", "É two Three", *(" ".join(rng.choices("aB cé d\te".split(" "), k=rng.randint(1, 60))) for _ in range(50))]:
        assert simhash.fingerprint(text) == slow_fingerprint(text)


def clustered(rng, n):
    """Fingerprints of which many lie a few bits apart."""
    out = []
    for _ in range(n):
        base = rng.choice(out) if out and rng.random() < 0.6 else rng.getrandbits(64)
        out.append(base ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 5))}))
    return sorted(set(out))


@pytest.mark.parametrize("shard", [20_000, 200])
def test_trees_link_all_near_fingerprints(spark, monkeypatch, shard):
    monkeypatch.setattr(simhash, "SHARD", shard)
    monkeypatch.setattr(simhash, "LEAF", 16)
    values = np.array(clustered(random.Random(4), 1500), np.uint64)
    signed = [int(v) for v in values.view(np.int64)]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 4)
    want = groups([(signed[i], signed[j]) for i, j in zip(a, b) if i < j], signed)
    got = {v: v for v in signed} | {r["node"]: r["root"] for r in components(simhash.links(frame)).collect()}
    assert got == want


def test_every_row_gets_its_group(spark):
    words = [f"w{i}" for i in range(400)]
    long, edited = " ".join(words), " ".join([*words[:399], "changed"])
    rows = [(5, long), (3, long.upper()), (9, edited), (7, None), (8, ""), (1, "quite another text of a few words"), (None, long), (5, long), (2, "x")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, fingerprint int")
    assert bin(simhash.fingerprint(long) ^ simhash.fingerprint(edited)).count("1") <= 4
    got = sorted((r["doc_id"] or -1, r["component_id"]) for r in simhash.near_duplicates(docs).collect())
    assert got == [(-1, 3), (1, 1), (2, 2), (3, 3), (5, 3), (5, 3), (7, 7), (8, 7), (9, 3)]
    kept = simhash.one_of_each(docs.withColumn("component_id", docs.doc_id))
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [-1, 1, 2, 3, 7]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_an_id_on_different_texts_loses_none_of_them(spark):
    # Made-up texts: id 5 stands on a copy of document 3 and on two texts of its own, one of them twice.
    texts = [" ".join(f"{word}{i}" for i in range(30)) for word in ("a", "b", "c")]
    rows = [(3, texts[0]), (5, texts[0]), (5, texts[1]), (5, texts[1]), (5, texts[2]), (6, texts[2])]
    kept = simhash.one_of_each(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, fingerprint int")).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == [(3, texts[0]), (5, texts[1]), (5, texts[2])]


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (5, 4), (5, 4)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(8, 60)} | {5: 4}
