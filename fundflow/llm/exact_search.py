"""Exact top-k search by inner product: the threshold algorithm over sorted per-dimension lists.

Candidates are cut into blocks of a few thousand vectors.  A task sorts each dimension of its block
once; every query then reads the lists from the end that suits the sign of its own component, deeper
and deeper, and scores the vectors it meets.  A vector not met yet cannot score more than the values
reached in all lists allow, so reading stops once that bound is below the k-th best score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.llm.tables import read

BLOCK_ROWS = 8192
SCALE = 1024
FIRST_DEPTH = 32
LONGEST = 2**63 - 1


class Block:
    """Some candidates with their sorted lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.largest = np.abs(vectors).max(initial=0)
        self.order = np.argsort(vectors, axis=0, kind="stable").T

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        if self.largest * np.abs(query).max(initial=0) * len(query) < 2**53:
            return (self.vectors[rows] @ query).astype(np.int64)
        whole = [int(x) for x in query]  # beyond what a double holds exactly
        return np.array([max(-LONGEST, min(LONGEST, sum(int(a) * b for a, b in zip(v, whole, strict=True))))
                         for v in self.vectors[rows]], np.int64)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates but the query itself; ties go to smaller ids."""
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        seen = self.ids == query_id
        used = np.flatnonzero(query)
        down = query[used] > 0
        depth = FIRST_DEPTH
        while True:
            if depth * 2 >= len(self.ids) or not len(used):
                fresh = np.flatnonzero(~seen)
            else:
                met = np.zeros(len(seen), bool)
                met[self.order[used[down], -depth:]] = True
                met[self.order[used[~down], :depth]] = True
                fresh = np.flatnonzero(met & ~seen)
            seen[fresh] = True
            rows, scores = np.concatenate([rows, fresh]), np.concatenate([scores, self._scores(fresh, query)])
            top = np.lexsort((self.ids[rows], -scores))[:k]
            rows, scores = rows[top], scores[top]
            if seen.all():
                break
            reached = self.order[used, np.where(down, len(seen) - depth, depth - 1)]
            bound = float(self.vectors[reached, used] @ query[used])
            if len(rows) == k and bound < scores[-1]:
                break
            depth *= 4
        return self.ids[rows], scores


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Scaled vectors as rows of whole numbers; missing last components count as 0."""
    lengths = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(vectors), max([width, *lengths])))
    out[np.repeat(np.arange(len(vectors)), lengths), np.concatenate([np.arange(n) for n in lengths] or [[]]).astype(int)] = (
        np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)))
    return out


def _search(k: int):
    """Scan of rows (block, query, id, vector), sorted: the candidates of a block, then its queries."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, block = None, [], None
        for batch in batches:
            numbers, queries = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            ids, vectors = batch.column(2).to_numpy(), _matrix(batch.column(3), 0)
            found: tuple[list, ...] = ([], [], [])
            turns = np.flatnonzero((numbers[1:] != numbers[:-1]) | (queries[1:] != queries[:-1])) + 1
            for low, high in zip([0, *turns], [*turns, len(ids)], strict=True):
                if high == low:
                    continue
                if numbers[low] != number:
                    number, parts, block = numbers[low], [], None
                if not queries[low]:
                    parts.append((ids[low:high], vectors[low:high]))
                    continue
                if block is None and parts:
                    width = max(v.shape[1] for _, v in parts)
                    block = Block(np.concatenate([i for i, _ in parts]),
                                  np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for _, v in parts]))
                for query_id, query in zip(ids[low:high], vectors[low:high], strict=True) if block else ():
                    width = block.vectors.shape[1]
                    best, scores = block.best(query_id, np.pad(query, (0, max(0, width - len(query))))[:width], k)
                    for column, values in zip(found, (np.full(len(best), query_id), best, scores), strict=True):
                        column.append(values)
            if found[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in found], ["query_id", "vec_id", "score"])

    return scan


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, odd)


def nearest(embeddings: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the k candidates with the highest inner product for each query.

    ``embeddings`` has vec_id and embedding; ``queries`` tells which of its rows are queries.  All
    rows are candidates, but for rows with the query's own id.  Components count as
    floor(1024 * x), so scores are whole numbers; ties go to the smaller vec_id.  Vectors that are
    null or hold null or infinite components take no part, nor do rows without an id.  Shorter
    vectors count as filled up with zeros; scores beyond a long are cut to its range.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"),
                                queries.alias("asks")).where(F.col("id").isNotNull() & usable(F.col("vector")))
    blocks = max(1, math.ceil(embeddings.count() / BLOCK_ROWS))
    candidates = vectors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("query"), "id", "vector")
    asked = vectors.where("asks").select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("query"), "id", "vector")
    found = (candidates.union(asked).repartition("block").sortWithinPartitions("block", "query")
             .mapInArrow(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_report(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches for every hundredth vector, among all vectors."""
    return nearest(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
