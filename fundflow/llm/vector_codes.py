"""Vector compression: each vector becomes a few bytes that name codebook entries.

Vectors are cut into equal parts, and each part position has a codebook of up to 256 entries, found
by k-means.  Nearest entries are found exactly, by the balls of k-means:

*   The ball of an entry holds the parts that were nearest to it before.  Only entries closer to it
    than twice the ball's radius can take parts over; the others are never looked at.
*   A part in the stable core, at less than half the distance to the next entry, stays without work.
*   Around the core lie rings.  A part is compared with the neighbours that its ring can reach.

Each round reads the vectors with their last entries and writes them with the new ones.  A task also
writes the sums of its parts by entry, so the vectors are read once a round and never shuffled.
Components are whole numbers, which makes all sums and distances exact and every rerun equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.exact_search import usable
from fundflow.llm.tables import read
from fundflow.session import run_folder

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Parts of one ball that are compared with the same neighbours.
RING_ROWS = 256


class Codes(NamedTuple):
    """``rows``: (vec_id, label, codes, error); ``codebooks``: whole numbers by part, entry and component."""

    rows: DataFrame
    codebooks: np.ndarray


class Balls:
    """The entries of one part position, each with all entries in the order of their distance to it."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.float64)
        self.norms = (self.entries**2).sum(1)
        gaps = self.norms[:, None] + self.norms - 2 * self.entries @ self.entries.T
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, 1)

    def nearest(self, parts: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part (of several the first) and its squared distance.

        ``last`` are the entries whose balls hold the parts.  An entry more than twice as far from
        the ball's centre as the part is farther from the part than the centre, so it is left out.
        """
        entry, error = last.copy(), ((parts - self.entries[last]) ** 2).sum(1)
        members = np.argsort(last, kind="stable")
        for ball in np.split(members, np.flatnonzero(np.diff(last[members])) + 1) if len(members) else ():
            centre = last[ball[0]]
            reach = np.searchsorted(self.gaps[centre], 4 * error[ball], "right")
            outer = reach > 1
            ball, reach = ball[outer], reach[outer]
            by_ring = np.argsort(reach, kind="stable")
            for low in range(0, len(ball), RING_ROWS):
                ring = by_ring[low : low + RING_ROWS]
                near, points = np.sort(self.order[centre, : reach[ring[-1]]]), parts[ball[ring]]
                distances = (points**2).sum(1)[:, None] + self.norms[near] - 2 * points @ self.entries[near].T
                best = distances.argmin(1)
                entry[ball[ring]], error[ball[ring]] = near[best], distances[np.arange(len(ring)), best]
        return entry, error


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; missing last components are 0."""
    lengths = np.diff(np.asarray(vectors.offsets))
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _assign(books: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (vec_id, label, vector, codes) with the nearest entries of ``books`` as new codes, and
    last a row with the ``totals`` by part and entry: the sum of each component, then the count."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        balls, schema = [Balls(book) for book in books], None
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(2), parts * width).reshape(-1, parts, width)
            last = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
            codes, errors = np.empty(last.shape, np.uint8), np.zeros(len(vectors))
            for p in range(parts):
                entry, error = balls[p].nearest(vectors[:, p], last[:, p])
                codes[:, p] = entry
                errors += error
                np.add.at(totals[p], entry, np.column_stack([vectors[:, p], np.ones(len(vectors))]).astype(np.int64))
            empty = pa.nulls(len(vectors), pa.list_(pa.int64()))
            rows = [*batch.columns[:3], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors.astype(np.int64)), empty]
            out = pa.RecordBatch.from_arrays(rows, ["vec_id", "label", "vector", "codes", "error", "totals"])
            schema = out.schema
            yield out
        if schema is not None:
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(1, f.type) for f in list(schema)[:-1]), pa.array([totals.ravel()], pa.list_(pa.int64()))], schema=schema)

    return run


def _moved(books: np.ndarray, assigned: DataFrame) -> np.ndarray:
    """The codebooks with each entry at the mean of its parts, rounded down; unused entries stay."""
    totals = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    sums = (assigned.where("totals is not null").select(F.posexplode("totals").alias("place", "n"))
            .groupBy("place").agg(F.sum("n").alias("n")).where("n != 0").toArrow())
    totals.ravel()[sums["place"].to_numpy()] = sums["n"].to_numpy()
    counts = totals[..., -1:]
    return np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), books)


def encode_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codes:
    """Codes for every row of ``embeddings`` (vec_id, embedding, label), and the codebooks they refer to.

    ``codes`` holds one byte for each part, the number of its entry; ``error`` is the squared distance
    between the vector and its entries.  Components count as floor(1024 * x).  The codebooks start as
    the vectors with the smallest ids (of a repeated id, the smallest vector first; rows without an
    id come last) and move for ``rounds`` rounds.  Vectors that are null or hold null or infinite
    components are left out.  Shorter vectors count as filled up with zeros.  Tables without a usable
    vector give no rows and empty codebooks.  Components too large for exact distances are refused
    (beyond about 11,000 at 16 components a part).
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code is one byte, so a codebook has 1 to 256 entries")
    spark = embeddings.sparkSession
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(SCALE * x).cast("long"))
    vectors = (embeddings.where(usable(F.col("embedding").cast("array<double>")))
               .select(F.col("vec_id").cast("long").alias("vec_id"), "label", scaled.alias("vector")))
    largest = F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))
    length, size = vectors.agg(F.max(F.size("vector")), F.max(largest)).first()
    width = max(1, -(-(length or 0) // parts))
    if 4 * width * (size or 0) ** 2 > 2**53:
        raise ValueError(f"components of up to {size / SCALE:.0f} are too large for exact distances")
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).toArrow()["vector"].combine_chunks()
    books = _matrix(first, parts * width).reshape(len(first), parts, width).swapaxes(0, 1).astype(np.int64)

    folder = run_folder(spark, "vector_codes")
    kind = vectors.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {kind}, vector array<bigint>, codes binary, error long, totals array<bigint>"
    state = vectors.withColumn("codes", F.lit(bytes(parts)))
    for turn in range(rounds + 1):
        state.mapInArrow(_assign(books), schema).write.parquet(f"{folder}/{turn}")
        assigned = spark.read.schema(schema).parquet(f"{folder}/{turn}")
        state = assigned.where("codes is not null").select("vec_id", "label", "vector", "codes", "error")
        if turn < rounds:
            books = _moved(books, assigned)
    return Codes(state.drop("vector"), books)


def vector_codes_report(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's code with its error, the error of all vectors of its label, and a digest of the codebooks."""
    rows, books = encode_vectors(read(spark, root, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    # dealt out by another value first, so that the join can split the rows of a very common label
    by_label = (rows.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
                .repartition(F.xxhash64("label_error")))
    return rows.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
