"""Corpus jobs on the smallest tables, against plain Python over the same rows."""

import hashlib
import math
import os
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from sensorlake.llm import queries

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
BLANKS = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def texts(spark, sf0001):
    return {r["doc_id"]: r["text"] or "" for r in queries.read(spark, sf0001, "documents").collect()}


def held_out(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts == 2


def test_packed_sequences_hold_every_token_once(spark, sf0001, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = set()
    for doc_id, text in texts.items():
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start:start + 4096]
            expected.add((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    rows = queries.packed_sequences(spark, sf0001).collect()
    assert len(rows) == len(expected) and {(r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows} == expected
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 4096 and len(ends) == math.ceil(sum(ends.values()) / 4096)


def test_benchmark_overlap_finds_every_shared_window(spark, sf0001, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = {}
    for r in queries.read(spark, sf0001, "benchmark").collect():
        item = words(r["text"])
        for i in range(max(len(item) - 9, min(len(item), 1))):
            windows.setdefault(tuple(item[i:i + 10]), set()).add(str(r["item_id"]))
    expected = set()
    for doc_id, text in texts.items():
        own, hit, items = words(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(own) - n + 1):
                if found := windows.get(tuple(own[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected.add((doc_id, len(own), len(hit), len(items), digest, bool(hit)))
    assert {tuple(r) for r in queries.benchmark_overlap(spark, sf0001).collect()} == expected


def test_quality_scores_agree_with_labels_that_were_held_out(spark, sf0001):
    labels = {r["doc_id"]: r["quality"] for r in queries.read(spark, sf0001, "labels").collect()}
    rows = queries.quality_scores(spark, sf0001).collect()
    assert all(r["held_out"] == held_out(r["doc_id"], 4) and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    tested = [r["predicted"] == labels[r["doc_id"]] for r in rows if r["held_out"] and labels.get(r["doc_id"]) is not None]
    assert sum(tested) / len(tested) > 0.85


def test_likeness_is_close_to_the_share_of_common_shingles(spark, sf0001, texts):
    ids = sorted(texts)
    rows = {r["doc_id"]: r for r in queries.neighbour_likeness(spark, sf0001).collect()}
    assert sorted(rows) == ids
    by_text = {}
    for doc_id, after in zip(ids, ids[1:] + ids[:1]):
        text, half = texts[doc_id], len(texts[doc_id]) // 2
        edited = text[:len(text) - half] + texts[after][:half]
        assert rows[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and rows[doc_id]["n_chars"] == len(text)
        by_text.setdefault(text, set()).add(rows[doc_id]["fingerprint"])
        a, b = ({tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (re.findall(BLANKS, t.lower()) for t in (text, edited)))
        if min(len(a), len(b)) > 500:
            assert abs(len(a & b) / min(len(a), len(b)) - rows[doc_id]["near_edited"]) < 0.15
    assert all(len(fingerprints) == 1 for fingerprints in by_text.values())


def test_base_scores_follow_from_counts_of_the_training_texts(spark, sf0001, texts):
    tokens = {i: [*re.findall(BLANKS, t.translate(LOWER)), None] for i, t in texts.items()}
    counts = Counter(w for i, words in tokens.items() if not held_out(i, 7) for w in words)
    n, v = counts.total(), len(counts)
    rows = queries.text_scores(spark, sf0001).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        words = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held_out(r["doc_id"], 7), len(words), sum(counts[w] > 0 for w in words), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, sf0001, texts):
    prints = {}
    for doc_id, text in texts.items():
        words = re.findall(BLANKS, text.translate(LOWER))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], np.uint64)
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * int((hashes >> np.uint64(b) & np.uint64(1)).sum()) > len(hashes))
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows = queries.near_duplicate_documents(spark, sf0001).collect()
    assert {(r["doc_id"], r["fingerprint"], r["component_id"]) for r in rows} == {(i, f"{p:016x}", group[i]) for i, p in prints.items()}
