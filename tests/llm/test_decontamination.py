import random

import pytest

from sensorlake.llm import decontamination
from sensorlake.llm.decontamination import SuffixAutomaton, remove_overlap, with_overlap, words_of


def brute_force(words, items, window):
    hit, found = set(), set()
    for item, own in items:
        size = min(window, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for at in range(len(words)):
            if size and tuple(words[at:at + size]) in windows:
                hit |= set(range(at, at + size))
                found.add(item)
    return hit, found


def test_automaton_finds_what_comparing_every_window_finds():
    rng = random.Random(1)
    for trial in range(300):
        letters = [b"a", b"b", b"c", b"d"][:rng.randint(1, 4)]
        items = [(str(i), rng.choices(letters, k=rng.randint(0, 9))) for i in range(rng.randint(0, 5))]
        window, text = rng.randint(1, 5), rng.choices([*letters, b"x"], k=30)
        spans, found = SuffixAutomaton(items, window).overlap(text)
        assert ({i for a, b in spans for i in range(a, b)}, found) == brute_force(text, items, window)


def test_words_split_at_signs_and_keep_other_letters():
    assert words_of("The É-2 ca_t\x7f's\x80\n") == ["the".encode(), "É".encode(), b"2", b"ca", b"t", "s\x80".encode()]


ITEMS = [(1, "one two three four five six"), (2, "short item"), (None, "no id at all"), (3, None), (4, "!!"), (1, "one two three four five six")]


@pytest.mark.parametrize("chars", [2_000_000, 10])
def test_overlap_is_the_same_however_the_items_are_split(spark, monkeypatch, chars):
    monkeypatch.setattr(decontamination, "AUTOMATON_CHARS", chars)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    texts = ["x One, two three FOUR y", "a short item; no id at all", None, "", "clean words"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x")], "doc_id long, text string, _overlap string")
    marked, name = with_overlap(docs, items, 4)
    got = sorted((r["doc_id"], r[name]["n_words"], r[name]["n_hit"], r[name]["items"]) for r in marked.collect())
    assert got == [(0, 6, 4, ["1"]), (0, 6, 4, ["1"]), (1, 7, 6, ["2"]), (2, 0, 0, []), (3, 0, 0, []), (4, 2, 0, [])]


def test_spans_are_cut_until_none_is_left(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rest = " and many other words that belong to nobody else"
    texts = ["É one two, [one two three four five] three four!" + rest, "one two three four five", "Clean. Text", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in remove_overlap(docs, items, 4, 0.6).collect()}
    assert got.keys() == {0, 2, 3} and got[2] == "Clean. Text" and got[3] is None
    assert words_of(got[0]) == ["É".encode(), *words_of(rest)]
    assert remove_overlap(docs.limit(0), items).count() == 0
