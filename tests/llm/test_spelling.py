"""Spelling variants against a comparison of all words with each other."""

import itertools
import random

import pytest

from dexlens.llm.spelling import choose_pivots, near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(counts, ratio=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None
    out = {}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        out[w] = form[w], root, n, len(near[w]), form[w] and counts[form[w]]
    return out


@pytest.fixture(scope="module")
def counts():
    draw = random.Random(3)
    words = {}
    for _ in range(250):
        word = "".join(draw.choice("abcdéø") for _ in range(draw.randint(4, 9)))
        for n in (5000, 300, 20, 2, 1):
            words[word] = n
            at = draw.randrange(len(word))
            word = draw.choice([word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1 :]])
            if len(word) < 4:
                break
    return words | {"aaaaaaa": 50, "aaaaaaaa": 5, "aaaaaa": 500, "abababab": 7, "bababab": 70}


def test_all_near_words_are_found(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    found = {(r.word, r.near) for r in near_words(words).collect()}
    assert found == {pair for pair in itertools.permutations(counts, 2) if one_edit(*pair)}


def test_forms_and_roots(spark, counts):
    rows = [(*r, "x", 1) for r in counts.items()] + [(None, 5, "x", 1), ("nocount", None, "x", 1), ]
    words = spark.createDataFrame(rows, "word string, n long, key string, last int")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(words).collect()}
    assert found == variants(counts)
    assert sum(1 for form, root, *_ in found.values() if form != root and form) > 20


def test_short_words_have_no_near_words(spark):
    words = spark.createDataFrame([("abc", 1), ("abcd", 100), ("", 3)], "word string, n long")
    found = {r.word: tuple(r)[1:] for r in spelling_variants(words).collect()}
    assert found["abc"] == (None, "abc", 1, 0, None)
    assert found["abcd"] == (None, "abcd", 100, 0, None)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_pivots_are_the_cheapest_disjoint_pair():
    draw = random.Random(1)
    for _ in range(200):
        places = sorted(draw.sample(range(12), draw.randint(3, 6)))
        costs = [draw.randint(1, 9) for _ in places]
        cost = dict(zip(places, costs))
        a, b = choose_pivots(places, costs)
        assert b - a >= 2
        assert cost[a] + cost[b] == min(cost[x] + cost[y] for x in places for y in places if y - x >= 2)
