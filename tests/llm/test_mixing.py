"""The source mix against its rules, on made-up documents with large groups of equal rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundflow.llm.mixing import MOST_COPIES, WEIGHTS, draw_copies


def plain_targets(sizes):
    """Share the whole size by weight; sources at their most hand the excess to the others, again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[k % len(WEIGHTS)] for k, s in enumerate(order)}
    target, total = {}, float(sum(sizes.values()))
    while True:
        level = (total - sum(target.values())) / (sum(w for s, w in weight.items() if s not in target) or 1)
        full = [s for s in order if s not in target and weight[s] * level > MOST_COPIES * sizes[s]]
        if not full:
            return {s: target.get(s, weight[s] * level) for s in order}
        target |= {s: float(MOST_COPIES * sizes[s]) for s in full}


@pytest.fixture(scope="module")
def drawn(spark):
    """A million equal rows in one source; few rows, empty texts and missing sources in others."""
    many = spark.range(1_000_000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("one two three").alias("text"), F.lit("web").alias("source"))
    other = spark.range(900).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 700).cast("int")).alias("text"),
                                    F.element_at(F.array(F.lit("books"), F.lit("code"), F.lit(None)), (F.col("id") % 3 + 1).cast("int")).alias("source"))
    return draw_copies(many.union(other)).checkpoint()


def test_every_document_once_and_no_source_off_its_target(drawn):
    rows = drawn.groupBy("source").agg(F.count(F.lit(1)).alias("documents"), F.sum("words").alias("size"), F.max("words").alias("longest"),
                                       F.sum(F.col("copies") * F.col("words")).alias("taken"), F.max("target").alias("target"),
                                       F.max("copies").alias("most"), F.min("copies").alias("least")).collect()
    assert {r.source: r.documents for r in rows} == {"web": 1_000_000, "books": 300, "code": 300, None: 300}
    want = plain_targets({r.source: r["size"] for r in rows})
    for r in rows:
        assert r.target == pytest.approx(want[r.source])
        assert abs(r.taken - r.target) <= r.longest and 0 <= r.least <= r.most <= MOST_COPIES
        assert r.most - r.least <= 1
