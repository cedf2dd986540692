import random

import pytest

from sensorlake.llm import quality


def text(rng, good):
    """An invented text: plain words, or the same with signs behind every word."""
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 200))]
    return " ".join(words) + "." if good else " ".join(w + rng.choice(["###", "$$$"]) for w in words)


@pytest.mark.parametrize("bad_labels", [True, False])
def test_learns_from_good_examples_and_unlabelled_text(spark, bad_labels):
    rng = random.Random(5)
    kinds = [rng.random() < 0.7 for _ in range(1500)]
    docs = spark.createDataFrame([(i, text(rng, k), i) for i, k in enumerate(kinds)], "doc_id long, text string, score long")
    labels = spark.createDataFrame([(i, int(k)) for i, k in enumerate(kinds) if i < 300 and (k or bad_labels)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.learn(docs, labels)
    assert abs(model.prior - 0.7) < 0.1
    scored = quality.with_score(docs, model).where("doc_id >= 300").select("doc_id", "score").collect()
    right = sum((r["score"] >= 0.7) == kinds[r["doc_id"]] for r in scored)
    assert right / len(scored) > 0.97


def test_odd_rows_get_a_score(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "a"), (2, "x" * 100_000)], "doc_id long, text string")
    empty = spark.createDataFrame([], "doc_id long, quality int")
    for learnt_from in (docs, docs.limit(0)):
        scores = [r["score"] for r in quality.with_score(docs, quality.learn(learnt_from, empty)).collect()]
        assert scores == [0.5] * 4
