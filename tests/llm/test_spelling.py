"""Spelling variants against plain versions on made-up words."""

from __future__ import annotations

import random
from collections import Counter

from fundflow.llm import spelling
from fundflow.llm.spelling import count_words, near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_variants(counts, times=5):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= times * counts[w] else None for w, f in form.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return sorted((w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items())


def made_up_words(seed, size, letters="abcdeé×", lengths=(1, 2, 5, 6, 7)):
    rng = random.Random(seed)
    words = {"".join(rng.choices(letters, k=rng.choice(lengths))) for _ in range(size)}
    return {w: int(10 ** rng.uniform(0, 5)) for w in words}


def test_variants_equal_brute_force(spark):
    counts = made_up_words(1, 900) | {"z" * 5000: 9, "z" * 5001: 50, "z" * 4999 + "y": 9000, "𝄞a": 2, "𝄞": 11}
    table = spark.createDataFrame([*counts.items()], "word string, n long").repartition(4)
    got = spelling_variants(table).collect()
    assert sorted(map(tuple, got), key=str) == sorted(plain_variants(counts), key=str)


def test_split_blocks_lose_and_repeat_no_pair(spark, monkeypatch):
    counts = made_up_words(2, 500, "ab", (7, 8))
    table = spark.createDataFrame([*counts.items()], "word string, n long")
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", 40)
    got = Counter((r.word, r.near) for r in near_words(table).collect())
    assert got == {(w, v): 1 for w in counts for v in counts if one_edit(w, v)}


def test_words_are_counted_over_all_texts(documents):
    texts = ["Letters LETTERS letter's", None, "", "élÉmentS letters", "letters9letters-short", "straße " * 70_000]
    got = {r.word: r.n for r in count_words(documents(*texts), min_count=1).collect()}
    assert got == {"letters": 5, "letter": 1, "élÉments": 1, "straße": 70_000}
    assert {r.word for r in count_words(documents(*texts)).collect()} == {"letters", "straße"}


def test_odd_tables(spark):
    schema = "word string, n long, form string, block string"
    assert spelling_variants(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, 4, "x", "y"), ("", 3, "x", "y"), ("words", 2, "x", "y"), ("words", 1, "x", "y"), ("word", 15, "x", "y")]
    got = spelling_variants(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, got)) == [("", None, "", 3, 0, None), ("word", None, "word", 15, 1, None), ("words", "word", "word", 3, 1, 15)]
    assert count_words(spark.createDataFrame([], "text string")).collect() == []
