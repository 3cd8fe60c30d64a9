"""Vector codes against plain k-means on whole numbers."""

from __future__ import annotations

import hashlib
import math
import os
import random

import numpy as np
from fundflow.llm.vector_codes import Balls, encode_vectors, vector_codes_report


def plain_codes(vectors, entries, rounds, parts=4):
    """Codes, errors and codebooks of vectors in the order of their ids, without any short cut."""
    width = len(vectors[0]) // parts
    pieces = [[tuple(math.floor(1024 * x) for x in v[p * width:(p + 1) * width]) for v in vectors] for p in range(parts)]
    books = [piece[:entries] for piece in pieces]
    for turn in range(rounds + 1):
        codes, errors = [], [0] * len(vectors)
        for p in range(parts):
            codes.append([])
            for k, x in enumerate(pieces[p]):
                error, entry = min((sum((a - b) ** 2 for a, b in zip(x, c)), e) for e, c in enumerate(books[p]))
                codes[p].append(entry)
                errors[k] += error
            if turn < rounds:
                members = [[x for x, c in zip(pieces[p], codes[p]) if c == e] for e in range(len(books[p]))]
                books[p] = [tuple(sum(c) // len(m) for c in zip(*m)) if m else old for m, old in zip(members, books[p])]
    return [bytes(c) for c in zip(*codes)], errors, books


def test_codes_equal_plain_k_means(spark):
    rng = random.Random(4)
    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(9)]
    vectors = [[x + rng.gauss(0, 0.1) for x in rng.choice(centres)] for _ in range(300)]
    vectors[5] = vectors[3]  # two equal entries: ties go to the first
    vectors[40:90] = [vectors[3]] * 50
    rows = [(10 * k, v, rng.choice(["a", "b", None])) for k, v in enumerate(vectors)]
    odd = [(-1, None, "a"), (-2, [math.nan] * 8, "a"), (-3, [0.5, None] * 4, "a"), (-4, [math.inf] * 8, None)]
    shuffled = rng.sample(rows, len(rows)) + odd
    table = spark.createDataFrame(shuffled, "vec_id long, embedding array<double>, label string").repartition(5)
    got = encode_vectors(table, entries=16, rounds=3)
    codes, errors, books = plain_codes(vectors, 16, 3)
    assert got.codebooks.tolist() == [[list(c) for c in book] for book in books]
    assert {r.vec_id: (bytes(r.codes), r.error) for r in got.rows.collect()} == {
        10 * k: (c, e) for k, (c, e) in enumerate(zip(codes, errors))}


def test_balls_find_the_nearest_entry_from_any_start():
    rng = np.random.default_rng(1)
    entries, parts = rng.integers(-9, 9, (40, 3)), rng.integers(-12, 12, (3000, 3))
    distances = ((parts[:, None] - entries) ** 2).sum(2)
    for last in (np.zeros(3000, np.int64), rng.integers(0, 40, 3000), distances.argmin(1)):
        entry, error = Balls(entries).nearest(parts.astype(float), last)
        assert (entry == distances.argmin(1)).all() and (error == distances.min(1)).all()


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int, codes string, error string"
    assert encode_vectors(spark.createDataFrame([], schema)).rows.collect() == []
    assert encode_vectors(spark.createDataFrame([(1, None, None, "x", "y")], schema)).rows.collect() == []
    rows = [(None, [1.0], 1, "x", "y"), (7, [1.0, 2.0, 3.0, 4.0, 5.0], None, "x", "y"), (7, [], 2, "x", "y"), (7, [], 2, "x", "y")]
    got = encode_vectors(spark.createDataFrame(rows, schema))
    assert got.codebooks.shape == (4, 4, 2)
    assert sorted((r.vec_id or 0, r.label or 0, r.codes.hex(), r.error) for r in got.rows.collect()) == [
        (0, 1, "03000000", 0), (7, 0, "02020200", 0), (7, 2, "00000000", 0), (7, 2, "00000000", 0)]


def test_report_over_the_whole_table(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = spark.read.parquet(f"{root}/embeddings.parquet").orderBy("vec_id").collect()
    codes, errors, books = plain_codes([r.embedding for r in table], 256, 4)
    digest = hashlib.sha256(",".join(str(x) for book in books for c in book for x in c).encode()).hexdigest()
    by_label = {}
    for r, e in zip(table, errors):
        by_label[r.label] = by_label.get(r.label, 0) + e
    assert sorted(map(tuple, vector_codes_report(spark, root).collect())) == [
        (r.vec_id, c.hex(), e, by_label[r.label], digest) for r, c, e in zip(table, codes, errors)]
