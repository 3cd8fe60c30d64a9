"""Near-duplicate documents: MinHash bands find candidates, full shingle sets confirm them.

1.  Every text becomes a set of five-word shingles, with ``BANDS * ROWS`` universal hash minima.
    Equal sets are one class from here on, so exact copies cost one comparison each.
2.  Classes that agree in all rows of a band share a bucket.  Each bucket's smallest document is
    compared with every other one; this links most copies without looking at all pairs of a bucket.
3.  Where a bucket still holds documents of different components, those outside its main component
    are compared with all the others, block against block: by signature, then by shingle set.
4.  Only pairs whose full shingle sets are similar enough are links.  The links of both passes are
    joined to connected components.

Two documents of similarity 0.75 share no bucket once in four million times; closer ones less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.operators.components import connected_components
from fundflow.llm.tables import read, saved, without
from fundflow.llm.words import blocks_of_words, mix, shingle_sets

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS = 40
ROWS = 4
PROBES = 256
TARGETS = 1024

_SEEDS = np.random.default_rng(20).integers(0, 2**32, (2, BANDS * ROWS), dtype=np.uint32)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
# Of 160 minima each agrees with the chance of the similarity: five deviations below it lie 0.17 lower.
_SIGNATURE_MARGIN = 5 * (0.75 * 0.25 / (BANDS * ROWS)) ** 0.5


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set the least value of every universal hash a * x + b modulo 2**32, its low half."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    firsts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    least = np.empty((len(sets), BANDS * ROWS), np.uint16)
    for k, (a, b) in enumerate(_SEEDS.T):
        least[:, k] = np.minimum.reduceat(values * (a | np.uint32(1)) + b, firsts).astype(np.uint16)
    return least


def _lists(values: np.ndarray, lengths: np.ndarray | list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]), pa.int32()), pa.array(values.view(np.int64)))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in blocks_of_words(batch.column(1)):
            sets = shingle_sets(words, SHINGLE_WORDS)
            sizes = np.array([len(s) for s in sets])
            digests = np.zeros(len(sets), np.uint64)
            bands = np.zeros((0, BANDS), np.uint64)
            marks = iter(())
            if full := [s for s in sets if len(s)]:
                digests[sizes > 0] = [np.add.reduce(mix(s)) for s in full]
                least = _minima(full)
                bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
                for k in range(ROWS):
                    bands = mix(bands * _SPREAD + least[:, k::ROWS])
                bands = bands << np.uint64(8) | np.arange(BANDS, dtype=np.uint64)
                marks = iter(least)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(words.first_text, len(sets)),
                pa.array(sizes, pa.int64()),
                pa.array(digests.view(np.int64)),
                _lists(bands.ravel(), np.where(sizes > 0, BANDS, 0)),
                pa.array([next(marks).tobytes() if n else b"" for n in sizes], pa.binary()),
            ], ["doc", "size", "digest", "bands", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in blocks_of_words(batch.column(1)):
            sets = shingle_sets(words, SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(words.first_text, len(sets)),
                 _lists(np.concatenate(sets), [len(s) for s in sets])], ["doc", "shingles"])


def _with_leader(members: DataFrame, *keys: str) -> DataFrame:
    """Members of groups of two and more, with the group's smallest document as ``leader``.

    The groups are dealt out by another value before the join, so that it shuffles both sides and
    adaptive execution can split a group that holds a large share of the rows.
    """
    groups = members.groupBy(*keys).agg(F.min("doc").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return members.join(groups.drop("n").repartition(F.xxhash64("leader")), list(keys))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("b_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(left, "a").join(right, "b")
            .where(100 * shared >= SIMILARITY_PERCENT * (F.size("a_set") + F.size("b_set") - shared))
            .select("a", "b"))


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Probes and targets with similar signatures, of sorted blocks (band, chunk, slice).

    A block's probes come first; they are at most a few hundred, and its targets stream past them.
    A pair counts only in the first band that it shares.  Each probe found comes with its targets in
    ``others``, each target without.
    """
    block, probes = None, []
    docs = labels = sizes = marks = None
    for batch in batches:
        keys = np.stack([batch.column(k).to_numpy() for k in range(3)], 1)
        target, doc, label, size = (batch.column(k).to_numpy() for k in range(3, 7))
        mark = np.frombuffer(b"".join(batch.column(7).to_pylist()), np.uint16).reshape(len(doc), -1)
        turns = np.flatnonzero((keys[1:] != keys[:-1]).any(1) | (target[1:] != target[:-1])) + 1
        rows: tuple[list, ...] = ([], [], [], [], [], [])
        for low, high in zip([0, *turns], [*turns, len(doc)], strict=True):
            if high == low:
                continue
            if block != tuple(keys[low].tolist()):
                block, probes = tuple(keys[low].tolist()), []
            part = (doc[low:high], label[low:high], size[low:high], mark[low:high])
            if target[low] == 0:
                probes.append(part)
                docs, labels, sizes, marks = (np.concatenate(x) for x in zip(*probes, strict=True))
                continue
            met = np.zeros(high - low, bool)
            for d, c, n, m in zip(docs, labels, sizes, marks, strict=True) if probes else ():
                other = np.flatnonzero((part[1] != c) & (100 * np.minimum(part[2], n) >= SIMILARITY_PERCENT * np.maximum(part[2], n)))
                same = part[3][other] == m
                near = same.mean(1) >= SIMILARITY_PERCENT / 100 - _SIGNATURE_MARGIN
                near &= same.reshape(-1, BANDS, ROWS).all(2).argmax(1) == block[0] & 255
                if near.any():
                    met[other[near]] = True
                    for column, value in zip(rows, (*block, 0, d, part[0][other[near]]), strict=True):
                        column.append(value)
            for d in part[0][met]:
                for column, value in zip(rows, (*block, 1, d, []), strict=True):
                    column.append(value)
        kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds, strict=True)],
                                         ["band", "chunk", "slice", "target", "doc", "others"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of the sorted rows of ``_alike`` whose full shingle sets are similar enough."""
    block, asked = None, {}
    for batch in batches:
        a, b = [], []
        columns = [batch.column(k).to_pylist() for k in range(6)]
        for row, (*key, target, doc, others) in enumerate(zip(*columns, strict=True)):
            if key != block:
                block, asked = key, {}
            shingles = batch.column(6)[row].values.to_numpy()
            if target == 0:
                for other in others:
                    asked.setdefault(other, []).append((doc, shingles))
                continue
            for probe, own in asked.get(doc, ()):
                at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
                shared = int((shingles[at] == own).sum())
                if 100 * shared >= SIMILARITY_PERCENT * (len(own) + len(shingles) - shared):
                    a.append(min(probe, doc))
                    b.append(max(probe, doc))
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _across_components(buckets: DataFrame, components: DataFrame, signatures: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between documents of one bucket that are not yet in one component.

    Pairs are found and confirmed within blocks, so rows are made for documents and links only,
    never for all pairs of a bucket.
    """
    members = saved(buckets.join(components.withColumnRenamed("node", "doc"), "doc", "left")
                    .select("band", "doc", F.coalesce("component", "doc").alias("label")))
    tally = members.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"))
    mixed = (tally.groupBy("band").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("n"))
             .where("main.n < n")
             .select("band", F.col("main.label").alias("main"),
                     F.ceil((F.col("n") - F.col("main.n")) / PROBES).cast("int").alias("chunks"),
                     F.ceil(F.col("n") / TARGETS).cast("int").alias("slices")))
    open_rows = saved(members.join(mixed.repartition(F.xxhash64("band")), "band")
                      .join(signatures.select("doc", "size", "signature"), "doc"))
    chunk, part = (F.pmod(F.xxhash64("doc", F.lit(k)), F.col(c)).cast("int") for k, c in ((1, "chunks"), (2, "slices")))
    rest = ["doc", "label", "size", "signature"]
    probes = open_rows.where("label != main").select(
        "band", chunk.alias("chunk"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
        F.lit(0).alias("target"), *rest)
    targets = open_rows.select(
        "band", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), part.alias("slice"),
        F.lit(1).alias("target"), *rest)
    block = ("band", "chunk", "slice")
    alike = saved(probes.union(targets).repartition(*block).sortWithinPartitions(*block, "target")
                  .mapInArrow(_alike, "band long, chunk int, slice int, target int, doc long, others array<long>"))
    return (alike.join(sets, "doc").select(*block, "target", "doc", "others", F.array_sort("shingles").alias("shingles"))
            .repartition(*block).sortWithinPartitions(*block, "target").mapInArrow(_linked, "a long, b long"))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    ``component_id`` is the smallest id linked with the document, directly or over others; the
    document that bears it is kept.  Null and empty texts have no shingles and are linked with
    nothing.  Rows that repeat an id count as one document and share its component.  A row without
    an id is linked with nothing and is kept; its component is null.
    """
    texts = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    signatures = saved(texts.mapInArrow(
        _signatures, "doc long, size long, digest long, bands array<long>, signature binary"))
    usable = signatures.where("size > 0 and doc is not null")

    copies = saved(_with_leader(usable.select("doc", "size", "digest"), "size", "digest")
                   .where("doc != leader").select("doc", "leader", "digest"))
    # A repeated id may have other texts, which are no copies.  They are told apart after the join by id,
    # so that the rows stay dealt by id for the joins to come.
    copied = copies.select(F.col("doc").alias("copy"), F.col("digest").alias("copied"))
    singles = usable.join(copied, (F.col("doc") == F.col("copy")) & (F.col("digest").bitwiseXOR(F.col("copied")) == 0), "left_anti")
    buckets = saved(_with_leader(singles.select("doc", F.explode("bands").alias("band")), "band"))

    involved = buckets.select("doc").distinct()
    sets = saved(texts.join(involved, "doc", "left_semi").mapInArrow(_sets, "doc long, shingles array<long>"))
    stars = buckets.where("doc != leader").select(F.col("leader").alias("a"), F.col("doc").alias("b")).distinct()
    near_leaders = connected_components(_confirmed(stars, sets))
    across = _across_components(buckets, near_leaders, singles, sets)

    components = connected_components(near_leaders.union(across).union(copies.select("doc", "leader"))).withColumnRenamed("node", "doc")
    component = F.coalesce("component", "doc")
    return signatures.join(components, "doc", "left").select(
        F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("doc"), F.lit(True)).alias("kept"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each group of near duplicates, the one of the smallest id."""
    return without(documents, near_duplicates(documents).where("not kept"))


def near_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicates(read(spark, root, "documents"))
