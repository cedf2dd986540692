import math
import random
from collections import Counter

import pytest

from sensorlake.llm import katz


def slow_scores(rows):
    """The same model with plain dictionaries; also checks that every distribution sums to one."""
    texts = [((t or "").lower().split() + ["</>"], train) for _, t, train in rows]
    words, pairs = Counter(), Counter()
    for tokens, train in texts:
        if train:
            words.update(tokens)
            pairs.update(zip(["<>", *tokens], tokens))
    contexts = words + Counter({"<>": sum(bool(t) for _, t in texts)})

    def part(counts):
        seen = [0, *(sum(c == r for c in counts.values()) for r in range(1, 7))]
        return katz.Counts(sum(counts.values()), len(counts), katz.np.array(seen[1:])).discounts()

    word_part, pair_part, n = part(words), part(pairs), sum(words.values())
    single = {w: word_part[min(c, 6)] * c / (n + 0.5) for w, c in words.items()}
    single[None] = 1 - sum(single.values())

    def bigram(v, w):
        own = {b: pair_part[min(c, 6)] * c / (contexts[v] + 0.5) for (a, b), c in pairs.items() if a == v}
        weight = (1 - sum(own.values())) / (1 - sum(single[b] for b in own))
        assert math.isclose(sum(own.values()) + weight * sum(p for b, p in single.items() if b not in own), 1)
        return own.get(w) or weight * single.get(w, single[None])

    for (doc_id, _, _), (tokens, _) in zip(rows, texts):
        base = sum(math.log10((words[w] + 1) / (n + len(words) + 1)) for w in tokens)
        yield (doc_id, len(tokens), sum(words[w] > 0 for w in tokens), n, round(base, 6),
               round(sum(math.log10(bigram(v, w)) for v, w in zip(["<>", *tokens], tokens)), 6))


@pytest.mark.parametrize("block", [2_500_000, 7])
def test_scores_equal_plain_dictionaries(spark, monkeypatch, block):
    monkeypatch.setattr(katz, "BLOCK_TOKENS", block)
    rng = random.Random(6)
    words = [f"w{i}" for i in range(40)]
    rows = [(i, " ".join(rng.choices(words, [1 / (j + 1) for j in range(40)], k=rng.randint(0, 30))), i % 4 > 0) for i in range(40)]
    rows += [(None, "W1 É new", False), (7, None, True), (7, None, True), (8, "W1 w2", None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, train boolean, score int")
    got = [(*r[:4], round(r[4], 6), round(r[5], 6)) for r in katz.scores(docs).collect()]
    want = sorted(slow_scores(rows), key=str)
    for a, b in zip(sorted(got, key=str), want, strict=True):
        assert a[:4] == b[:4] and a[4] == pytest.approx(b[4], abs=1e-5) and a[5] == pytest.approx(b[5], abs=1e-5)


def test_without_training_texts_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b", False)], "doc_id long, text string, train boolean")
    assert [tuple(r) for r in katz.scores(docs).collect()] == [(1, 3, 0, 0, 0.0, 0.0)]
    assert katz.scores(docs.limit(0)).count() == 0


def test_totals_pass_four_thousand_million():
    most = katz.np.array([2**32 - 1, 3], katz.np.uint32)
    rows = katz.pd.DataFrame({"kind": "words", "part": 0, "block": [0, 1], "keys": [katz.pack_keys(katz.np.array([5, 9], katz.np.uint64))] * 2,
                              "values": [katz.pack(most)] * 2})
    answered = katz.answer(("words", 0), rows)
    assert [katz.unpack(v, "i8").tolist() for v in answered["values"][:2]] == [[2**33 - 2, 6]] * 2
