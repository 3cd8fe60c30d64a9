"""The salted join equals the plain join, including hot keys and NULL keys."""

from __future__ import annotations

from collections import Counter

from fundflow.operators.skew import salted_left_join


def test_salted_join_equals_plain_join(spark):
    # made-up rows: key "hot" carries most left rows and has two right rows
    left = spark.range(0, 5000).selectExpr(
        "id AS seq", "CASE WHEN id % 10 < 8 THEN 'hot' WHEN id % 10 = 8 THEN CAST(id AS STRING) END AS k")
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("18", 3), ("none", 4)], "rk string, v int")
    plain = left.join(right, left["k"] == right["rk"], "left").select("seq", "k", "v")
    salted = salted_left_join(left, right, "k", "rk", "seq", share=0.02, salts=8).select("seq", "k", "v")
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))
