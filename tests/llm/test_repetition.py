"""Periodic runs against a search of every period, on made-up texts."""

import random

import pytest

from farebox.llm.repetition import collapsed, find_repetition, grammar, may_repeat, periodic_runs


def plain_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            end = at
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(least, 2 * period):
                found.setdefault((at, end + period - at), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def texts(count, seed):
    rng = random.Random(seed)
    for _ in range(count):
        words = [rng.randrange(rng.choice([1, 2, 2, 3, 5, 30])) for _ in range(rng.randrange(90))]
        if words and rng.random() < 0.6:
            start = rng.randrange(len(words))
            period = rng.randrange(1, len(words) - start + 1)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        yield words


@pytest.mark.parametrize("least", [12, 4])
def test_runs_equal_a_search_of_every_period(least):
    for words in texts(1500, least):
        expected = plain_runs(words, least)
        assert periodic_runs(words, least) == expected, words
        assert may_repeat(words, least) or not expected


def test_grammar_derives_the_text_and_repeats_no_pair():
    def derive(symbol, rules):
        return [w for part in rules[symbol] for w in derive(part, rules)] if symbol in rules else [symbol]

    for words in texts(500, 7):
        rest, rules = grammar(words)
        assert [w for s in rest for w in derive(s, rules)] == words
        places = {}
        for i, pair in enumerate(zip(rest, rest[1:])):
            assert i - places.setdefault(pair, i) < 2  # only overlapping pairs (a a a) are left


def test_collapsed():
    words = "so a b a b a b a b a b a b then".split()
    assert periodic_runs([hash(w) % 1000 + 1 for w in words]) == [(1, 12, 2)]
    assert collapsed(words, [(1, 12, 2)]) == ["so", "a", "b", "then"]


def test_find_repetition_on_odd_rows(spark):
    loop = " ".join(f"w{i % 700}" for i in range(60_000))
    rows = [(1, None, 0), (2, "", 0), (None, "é " * 20, 0), (None, "é\t" * 20, 0), (3, loop, 0), (4, "  one two\nthree ", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_repetition(docs).collect()), key=str)
    assert got == sorted([(1, [], ""), (2, [], ""), (None, [(0, 20, 1)], "é"), (None, [(0, 20, 1)], "é"),
                          (3, [(0, 60_000, 700)], " ".join(f"w{i}" for i in range(700))), (4, [], "one two three")], key=str)
    assert find_repetition(docs.limit(0)).count() == 0
