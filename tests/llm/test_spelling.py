"""Spelling variants against a comparison of all pairs; the words are made up for the test."""

import random
from collections import Counter

import pytest

from riverbed.llm.spelling import spelling_variants


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])


def _expected(words):
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((-m, v) for v, m in counts.items() if _one_edit(w, v)) for w in counts}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 5 * n else None for w, n in counts.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.fixture(scope="module")
def words():
    draw = random.Random(3)
    out = []
    for _ in range(150):
        word = "".join(draw.choices("abcé", k=draw.randint(5, 9)))
        out += [word] * draw.choice([5, 30, 200])
        for _ in range(3):
            at = draw.randrange(len(word))
            out += [word[:at] + draw.choice(["", "a", "ab", "d"]) + word[at + 1:]] * draw.choice([1, 5, 6, 40])
    out += ["x" * 700] * 5 + ["x" * 701] * 25 + ["x" * 702] * 125
    draw.shuffle(out)
    return out


@pytest.mark.parametrize("block", [4096, 16])
def test_variants_match_all_pairs(spark, words, block):
    """Blocks of 16 words cut nearly every group, so all pairs of blocks are compared."""
    rows = [(None if i % 7 == 0 else i, ", ".join(words[i::40]).replace("a", "A" if i % 2 else "a"), "x")
            for i in range(40)]
    docs = spark.createDataFrame([*rows, (1, None, None), (1, "", None), (2, "語 1234567 !?", None)],
                                 "doc_id long, text string, word string").repartition(5)
    assert {tuple(r) for r in spelling_variants(docs, block=block).collect()} == _expected(words)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling_variants(spark.createDataFrame([("short words only " * 9,)], "text string")).count() == 0
