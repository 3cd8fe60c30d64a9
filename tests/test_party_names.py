"""Names one letter apart, against a plain comparison of all pairs of made-up names."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from fundflow.plans.party_names import clean_name, similar_names


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_equals_plain_comparison(spark):
    rng = random.Random(3)
    names = {"".join(rng.choices("abب😀", k=rng.randrange(1, 7))) for _ in range(400)}
    names |= {"a", "aa", "aaa", "x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499}
    rows = [(name, k) for k, name in enumerate(sorted(names))]
    got = [tuple(r) for r in similar_names(spark.createDataFrame(rows, "name string, n long")).collect()]
    count = dict(rows)
    want = [(a, b, count[a], count[b]) for a, b in combinations(sorted(names), 2) if one_apart(a, b)]
    assert sorted(got) == want


def test_one_spelling_and_one_space(spark):
    raw = ["  علي‌‌رضا   كريم\t", "　‌", "", None]
    df = spark.createDataFrame([(r,) for r in raw], "name string")
    assert [r[0] for r in df.select(clean_name(F.col("name"))).collect()] == ["علی رضا کریم", "", "", None]
    assert similar_names(spark.createDataFrame([], "name string, n long")).isEmpty()


def test_repeated_empty_and_missing_names(spark):
    # a repeated name counts as often as it is given, and a missing one is similar to nothing
    rows = [("ab", 1), ("ab", 2), ("ac", 3), ("", 4), ("b", None), (None, 5), (None, 6), ("aabb", 7)]
    got = [tuple(r) for r in similar_names(spark.createDataFrame(rows, "name string, n long")).collect()]
    assert sorted(got, key=str) == [("", "b", 4, None), ("ab", "ac", 1, 3), ("ab", "ac", 2, 3), ("ab", "b", 1, None), ("ab", "b", 2, None)]


def test_shortened_names_are_shuffled_and_read_once(spark, capsys):
    similar_names(spark.createDataFrame([("ab", 1), ("ac", 2)], "name string, n long")).explain()
    assert capsys.readouterr().out.count("Generate explode(sequence") == 1
