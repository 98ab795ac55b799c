"""Spelling variants against a comparison of all words with all words."""

import random
from collections import Counter

import pytest

from fleetscope.llm import spelling

LETTERS = "abcdeéø"


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter leads from a to b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants_by_hand(texts, min_letters, min_count):
    lower = {c: c + 32 for c in range(65, 91)}
    n = Counter(w.translate(lower) for t in texts for w in spelling.RUN.findall(t or ""))
    n = {w: k for w, k in n.items() if len(w) >= min_letters and k >= min_count}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: b for w, b in best.items() if n[b] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, n[w], len(near[w]), form.get(w), n.get(form.get(w)), root(w)) for w in n)


@pytest.mark.parametrize("seed", [1, 2])
def test_all_near_words_are_found(spark, seed):
    draw = random.Random(seed)
    words = ["".join(draw.choices(LETTERS, k=draw.randint(4, 7))) for _ in range(150)]
    for w in words[:120]:  # made-up misspellings of the words above
        i = draw.randrange(len(w))
        words += [w[:i] + w[i + 1:], w[:i] + draw.choice(LETTERS) + w[i:], w[:i] + draw.choice(LETTERS) + w[i + 1:], w + w[-1]]
    texts = [" ".join(w.upper() if draw.random() < 0.1 else w for w in draw.choices(words, weights=[1 / (1 + i % 150) for i in range(len(words))], k=200)) for _ in range(40)]
    texts += [None, "", "12 + 7", texts[0], texts[0], "banana-banana,banana bananana" * 3, "À×÷ÿ ÀÀÀÀÀ àààà"]
    frame = spark.createDataFrame([(t, "own") for t in texts], "text string, word string")
    got = [(r["word"], r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling.variants(frame, 4, 2).collect()]
    assert sorted(got, key=lambda r: r[0]) == variants_by_hand(texts, 4, 2)


def test_pivots_are_the_rarest_disjoint_pair():
    draw = random.Random(3)
    for _ in range(300):
        word = "".join(draw.choices("abc", k=draw.randint(4, 9)))
        n = {x + y: draw.randint(1, 6) for x in "abc" for y in "abc"}
        grams = spelling.signature(word, n)
        pivots = [at for _, at, pivot in grams if pivot]
        assert len(grams) >= 3 and len(pivots) == 2 and pivots[1] - pivots[0] >= 2
        cost = {at: n[g] for g, at, _ in grams}
        assert sum(cost[at] for at in pivots) == min(cost[a] + cost[b] for a in cost for b in cost if b - a >= 2)


def test_chains_of_forms_end_at_one_root(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb"]
    frame = spark.createDataFrame([(" ".join([w] * 3 ** i),) for i, w in enumerate(chain, 1)], "text string")
    assert {r["word"]: r["root"] for r in spelling.variants(frame).collect()} == dict.fromkeys(chain, "bbbbb")


def test_a_very_long_text_counts_whole(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LONG_TEXT", 10)
    frame = spark.createDataFrame([("x" * 50_000 + " Word word",)], "text string")
    assert sorted(map(tuple, spelling.count_words(frame).collect())) == [("word", 2), ("x" * 50_000, 1)]


def test_empty_table(spark):
    assert spelling.variants(spark.createDataFrame([], "text string")).count() == 0
