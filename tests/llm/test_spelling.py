"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from fundlake.llm.spelling import spelling_variants, word_runs


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(count):
    near = {w: [v for v in count if v != w and one_edit(w, v)] for w in count}
    best = {w: min(vs, key=lambda v: (-count[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if count[v] >= 2 * count[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return Counter((w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items())


@pytest.fixture(scope="module")
def words(spark):
    """Made-up words over few letters, so that many are one edit apart, with ties and long ones."""
    pick = random.Random(5)
    some = ["".join(pick.choice("abé") for _ in range(pick.randint(3, 9))) for _ in range(700)] + ["ab" * 3000, "ab" * 3000 + "a"]
    rows = [(w, "extra") for i, w in enumerate(some) for _ in range(i % 7 + 2)] + [(None, "x"), ("", "x")]
    return spark.createDataFrame(rows, "word string, n string")


@pytest.mark.parametrize("block", [2048, 3])
def test_variants_equal_a_comparison_of_all_pairs(words, block):
    count = Counter(r["word"] for r in words.collect())
    count = {w: n for w, n in count.items() if w and len(w) >= 5 and n >= 3}
    assert Counter(map(tuple, spelling_variants(words, block=block).collect())) == plain_variants(count)


def test_no_words(words):
    assert spelling_variants(words.where("false")).count() == 0


def test_word_runs(spark):
    docs = spark.createDataFrame([(1, "Été d'ÉTÉ, x2Y _z"), (2, None), (3, ""), (4, "1 2")], "doc_id long, text string")
    assert Counter(map(tuple, word_runs(docs.selectExpr("*", "1 AS word")).collect())) == Counter(
        [(1, w) for w in ["Été", "d", "ÉtÉ", "x", "y", "z"]])
