"""Quality scores from a small byte-level convolutional network, trained and run in numpy.

Every byte has a learned vector, and every 8 bytes come with the share of them that echo what stood
shortly before.  Learned filters look at chunks of 24 bytes that start every 8 bytes, so that they
overlap and cover the whole text.  The strongest answer of each filter anywhere
in the text goes into one logistic unit, which gives the chance of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.tables import read

STEP, PARTS, WIDTH, FILTERS = 8, 3, 6, 32
ECHO_LAGS = range(3, 25)
TRAINING_DOCUMENTS = 3000
TRAINING_BYTES = 20_000
EPOCHS = 12
KEEP_FROM = 0.3
FOLDS = 5


class Network(NamedTuple):
    vectors: np.ndarray  # (256, WIDTH)
    filters: np.ndarray  # (STEP * WIDTH, PARTS, FILTERS)
    echoes: np.ndarray  # (PARTS, FILTERS)
    offsets: np.ndarray  # (FILTERS,)
    weights: np.ndarray  # (FILTERS,)
    bias: np.ndarray  # (1,)


def _steps(text: bytes) -> np.ndarray:
    """The text's bytes in rows of STEP, filled up with spaces to one chunk at least."""
    rows = max(PARTS, -(-len(text) // STEP))
    return np.frombuffer(text.ljust(rows * STEP, b" "), np.uint8).reshape(rows, STEP)


def _echo(steps: np.ndarray) -> np.ndarray:
    """For each row the share of its places whose next 4 bytes also stood there up to 24 bytes earlier."""
    data = steps.ravel().astype(np.uint32)
    four = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    same = np.zeros(len(data), bool)
    for lag in ECHO_LAGS:
        same[lag:-3] |= four[lag:] == four[:-lag]
    return same.reshape(steps.shape).mean(1, dtype=np.float32)


def _answers(net: Network, steps: np.ndarray, echo: np.ndarray) -> np.ndarray:
    """What each filter says to each chunk: the sum over the chunk's PARTS rows of bytes."""
    seen = net.vectors[steps].reshape(len(steps), -1) @ net.filters.reshape(STEP * WIDTH, -1)
    seen = seen.reshape(len(steps), PARTS, FILTERS) + echo[:, None, None] * net.echoes
    chunks = len(steps) - PARTS + 1
    return sum(seen[k : k + chunks, k] for k in range(PARTS))


def _strongest(net: Network, text: bytes, rows: int = 1 << 16) -> np.ndarray:
    """Each filter's strongest answer in the whole text, which is read in overlapping stretches."""
    steps = _steps(text)
    echo = _echo(steps)
    best = np.full(FILTERS, -np.inf, np.float32)
    for low in range(0, len(steps) - PARTS + 1, rows):
        np.maximum(best, _answers(net, steps[low : (high := low + rows + PARTS - 1)], echo[low:high]).max(0), out=best)
    return best


def score_texts(net: Network, texts: list[bytes]) -> np.ndarray:
    """The chance of good quality for each text."""
    best = np.array([_strongest(net, t) for t in texts], np.float32).reshape(len(texts), FILTERS)
    return 1 / (1 + np.exp(-(np.maximum(best + net.offsets, 0) @ net.weights + net.bias[0]).astype(np.float64)))


def train(texts: list[bytes], good: np.ndarray, seed: int = 5) -> Network:
    """A network fitted to ``texts`` by Adam; ``good`` holds 1 or 0 for each.

    Both kinds weigh the same, however many there are.  Without examples of both, every text
    gets the only kind's score.
    """
    rng = np.random.default_rng(seed)
    net = Network(*(rng.normal(0, s, shape).astype(np.float32) for s, shape in (
        (0.5, (256, WIDTH)), (0.12, (STEP * WIDTH, PARTS, FILTERS)), (0.3, (PARTS, FILTERS)),
        (0.01, FILTERS), (0.2, FILTERS), (0.01, 1))))
    if not 0 < good.sum() < len(good):
        net.weights[:] = 0
        net.bias[:] = 5 if not len(good) or good[0] else -5
        return net
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net]
    inputs = [_steps(t) for t in texts]
    echoes = [_echo(x) for x in inputs]
    balance = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    step, batch = 0, 32
    for epoch in range(max(EPOCHS, 1 + 3000 // len(texts))):
        rate = 0.01 if epoch < EPOCHS * 2 // 3 else 0.003
        order = rng.permutation(len(texts))
        for low in range(0, len(order), batch):
            slopes = [np.zeros_like(p) for p in net]
            for k in order[low : low + batch]:
                answers = _answers(net, inputs[k], echoes[k])
                at = answers.argmax(0)
                pooled = np.maximum(answers[at, np.arange(FILTERS)] + net.offsets, 0)
                error = balance[k] * (1 / (1 + np.exp(-(pooled @ net.weights + net.bias[0]))) - good[k]) / batch
                back = error * net.weights * (pooled > 0)
                rows = at[:, None] + np.arange(PARTS)
                chunks = inputs[k][rows]  # (FILTERS, PARTS, STEP)
                seen = net.vectors[chunks].reshape(FILTERS, PARTS, STEP * WIDTH)
                slopes[1] += np.einsum("f,fpw->wpf", back, seen)
                np.add.at(slopes[0], chunks, np.einsum("f,wpf->fpw", back, net.filters).reshape(FILTERS, PARTS, STEP, WIDTH))
                slopes[2] += (back[:, None] * echoes[k][rows]).T
                slopes[3] += back
                slopes[4] += error * pooled
                slopes[5] += error
            step += 1
            for value, slope, (mean, square) in zip(net, slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return net


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of all, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def fit_quality(documents: DataFrame, labels: DataFrame, size: int = TRAINING_DOCUMENTS) -> Network:
    """A network trained on at most ``size`` labelled documents of up to 20,000 bytes, half of them good if possible.

    ``labels`` has doc_id and quality (1 or 0); other values and held-out documents are passed over.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    picked = [usable.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size // 2) for q in (0, 1)]
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.octet_length("text") <= TRAINING_BYTES)
    sample = texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    return train([t.encode() for t in sample.column("text").to_pylist()], sample.column("quality").to_numpy().astype(np.float32))


def _score_column(net: Network, texts: pa.Array) -> np.ndarray:
    return score_texts(net, [t.as_py() for t in pc.fill_null(texts, "").cast(pa.binary())])


def _scan(net: Network):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_score_column(net, batch.column(1)))], ["doc_id", "score"])

    return scan


def score_quality(documents: DataFrame, net: Network) -> DataFrame:
    """(doc_id, score) for every row; the score, 0 to 1, is the chance of good quality.

    Whole texts are read; null texts count as empty, and an empty text is scored as a blank chunk.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan(net), "doc_id long, score double")


def keep_good(documents: DataFrame, net: Network) -> DataFrame:
    """``documents`` without those scored below 0.3, judged by the column ``text``.  No row is shuffled."""
    place = documents.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_score_column(net, batch.column(place)) >= KEEP_FROM))

    numbered = documents.toDF(*(f"column_{k}" for k in range(len(documents.columns))))  # names with dots do not pass
    return numbered.mapInArrow(kept, numbered.schema).toDF(*documents.columns)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score and verdict, by a network trained on the labelled four fifths."""
    documents = read(spark, root, "documents")
    net = fit_quality(documents, read(spark, root, "labels"))
    return score_quality(documents, net).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
