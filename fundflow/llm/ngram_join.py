"""Similarity join of documents on their word shingles, by prefixes of token combinations.

Two sets of similarity 0.9 differ in few shingles.  If both are sorted in one order, rarest first,
they must agree somewhere in their first few shingles, and only documents that do are compared.

1.  Shingles are counted in a table of fixed size, which all tasks add up.  What lies well above the
    mean is frequent.
2.  A rare shingle of a document's prefix is indexed alone.  Frequent ones are dealt into classes and
    indexed as pairs of one class; the prefix is extended until the two sets must still share a rare
    shingle or a pair, whatever the shingles in which they may differ.
3.  Documents with a common index entry share a bucket.  First some members of each bucket are
    compared with all others, which joins most copies without looking at all pairs.  Where a bucket
    still holds several components, the documents outside the largest are compared with the others:
    first each document is linked with one that looks similar, then what is still apart with all.
4.  Sizes and bitmaps of fixed length rule out most pairs, and longer bitmaps those of long documents;
    full shingle sets confirm the rest.

Equal sets count as one from the start.  Each of the steps is exact: no link can be missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.operators.components import connected_components
from fundflow.llm.tables import among, read, saved
from fundflow.llm.words import blocks_of_words, mix, shingle_sets

SHINGLE_WORDS = 3
SIMILARITY_PERCENT = 90
# Shingles are counted in this many places; the counts are sent to all tasks (4 MB).
COUNTERS = 1 << 20
SLICE_COUNTERS = 1 << 12
BITMAP_BITS = 1024
# Larger sets fill that bitmap, so they have a second one of about a bit per shingle, up to this length.
MOST_BITMAP_BITS = 1 << 16
# Documents are indexed apart by size: the largest of a level is this many times the smallest.
LEVEL_RATIO = 1.5
# Rounds that compare one member of each bucket with the others, and rounds that give each document one partner.
STAR_ROUNDS = 1
PARTNER_ROUNDS = 1
BLOCK_ROWS = 8192
INDEXED = "doc long, size long, digest long, bitmap binary, long_bitmap binary, entries array<long>"
# Tables of ids up to this length are sent to all executors, so that longer rows stay where they are.
MOST_BROADCAST = 1_000_000


def _place(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def _tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of the task's documents each place of the counter table occurs, by slice."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for words in blocks_of_words(batch.column(0)):
            counts += np.bincount(_place(np.concatenate(shingle_sets(words, SHINGLE_WORDS))), minlength=COUNTERS)
    slices = np.minimum(counts, 2**31 - 1).astype(np.int32).reshape(-1, SLICE_COUNTERS)
    used = np.flatnonzero(slices.any(1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.array([slices[k].tobytes() for k in used], pa.binary())], ["slice", "counts"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for k, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            totals[k] = totals.get(k, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["slice", "counts"])


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """The counter table over all ``texts`` (one column)."""
    schema, out = "slice int, counts binary", np.zeros((COUNTERS // SLICE_COUNTERS, SLICE_COUNTERS), np.int64)
    for row in texts.mapInArrow(_tallies, schema).repartition("slice").mapInArrow(_added, schema).collect():
        out[row.slice] = np.frombuffer(row.counts, np.int64)
    return np.minimum(out.ravel(), 2**31 - 1).astype(np.int32)


def _may_miss(size: int) -> int:
    """How many shingles of a set of this size a similar set may lack."""
    return size * (100 - SIMILARITY_PERCENT) // 100


def _levels(size: int) -> set[int]:
    """The levels of the sizes that a similar set can have, one or two.  Two similar sets share one."""
    least, most = -(-size * SIMILARITY_PERCENT // 100), size * 100 // SIMILARITY_PERCENT
    return {int(math.log(least, LEVEL_RATIO)), int(math.log(most, LEVEL_RATIO))}


def index_entries(shingles: np.ndarray, counts: np.ndarray, frequent: float) -> np.ndarray:
    """The index entries of one shingle set.

    Two different sets that are similar enough have an entry in common.  Take the set whose prefix
    ends first.  The other one lacks at most ``_may_miss`` of its shingles.  Leaving out that many
    leaves a rare shingle, or two frequent ones of one class, since one more than that would have to
    go: each rare shingle counts as one, and each frequent one but for the first of its class.  What
    is left also lies in the other prefix.
    """
    size = len(shingles)
    if 100 * size < SIMILARITY_PERCENT * (size + 1):
        return shingles[:0]  # only an equal set is similar enough
    tally = counts[_place(shingles)]
    order = np.lexsort((shingles, tally))
    shingles, common = shingles[order], tally[order] > frequent
    entries = []
    for level in _levels(size):
        classes = (mix(shingles) % np.uint64(max(1, _may_miss(int(LEVEL_RATIO**level))))).astype(np.int64)
        opens = np.zeros(size, bool)
        at = np.flatnonzero(common)
        opens[at[np.unique(classes[at], return_index=True)[1]]] = True
        end = int(np.searchsorted(np.cumsum(~opens), _may_miss(size) + 1)) + 1
        entry = mix(shingles[:end] + np.uint64(level))
        entries.append(entry[~common[:end]])
        pairs, kinds = entry[common[:end]], classes[:end][common[:end]]
        by_class = np.argsort(kinds, kind="stable")
        pairs, kinds = pairs[by_class], kinds[by_class]
        for step in range(1, len(kinds)):
            same = kinds[step:] == kinds[:-step]
            if not same.any():
                break
            entries.append(mix(pairs[step:][same] + pairs[:-step][same]))
    return np.unique(np.concatenate(entries))


def _lists(parts: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(p) for p in parts)]), pa.int32()), pa.array(values))


def _bitmap(shingles: np.ndarray, bits: int) -> bytes:
    """A bitmap in which each shingle turns one bit over.  Two of them differ in no more bits than the sets in shingles."""
    return np.packbits((np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()


def _long_bitmap(shingles: np.ndarray) -> bytes | None:
    size = len(shingles)
    return _bitmap(shingles, min(MOST_BITMAP_BITS, 1 << (size - 1).bit_length())) if size > BITMAP_BITS else None


def _indexed(counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's set size, a digest of its set, its bitmaps and its index entries."""
    mean = counts.mean()
    frequent = mean + 6 * mean**0.5 + 8  # unrelated rare shingles of one place do not add up to this

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in blocks_of_words(batch.column(1)):
                sets = shingle_sets(words, SHINGLE_WORDS)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(words.first_text, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([np.add.reduce(mix(s)) for s in sets], np.uint64).view(np.int64)),
                    pa.array([_bitmap(s, BITMAP_BITS) for s in sets], pa.binary()),
                    pa.array([_long_bitmap(s) for s in sets], pa.binary()),
                    _lists([index_entries(s, counts, frequent) for s in sets]),
                ], ["doc", "size", "digest", "bitmap", "long_bitmap", "entries"])

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in blocks_of_words(batch.column(1)):
            sets = shingle_sets(words, SHINGLE_WORDS)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first_text, len(sets)), _lists(sets)], ["doc", "shingles"])


def _similar_sizes(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= SIMILARITY_PERCENT * F.greatest(a, b)


def _folded(bitmap: bytes, length: int) -> np.ndarray:
    """The bitmap as it would be with ``length`` bytes."""
    return np.bitwise_xor.reduce(np.frombuffer(bitmap, np.uint8).reshape(-1, length))


def _alike_at_length(pairs: DataFrame, indexed: DataFrame) -> DataFrame:
    """The pairs (a, b) that the long bitmaps do not rule out.

    Their sets are the longest, and most pairs that the short bitmaps let through are theirs.
    """
    pairs = saved(pairs.distinct())
    maps = indexed.where("long_bitmap is not null").select("doc", "size", "long_bitmap")
    maps = among(maps, pairs.select("a").union(pairs.select("b")), "doc")
    for k in "ab":
        pairs = pairs.join(maps.select(F.col("doc").alias(k), F.col("size").alias(f"{k}_size"), F.col("long_bitmap").alias(f"{k}_map")), k, "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b, *sizes in zip(*(batch.column(c).to_pylist() for c in ("a_map", "b_map", "a_size", "b_size")), strict=True):
                length = min(len(a), len(b)) if a and b else 0
                keep.append(not length or bool(_close(_folded(a, length)[None], _folded(b, length)[None], np.array([sum(sizes)]))[0]))
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(keep, pa.bool_())) for k in "ab"], ["a", "b"])

    return pairs.mapInArrow(run, "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough.

    Sets are longer than all else here, so none is stored, and each travels once: that of ``b`` to
    its partners, and that of ``a`` to meet all of them.
    """
    pairs = saved(pairs.distinct())
    few = F.broadcast(pairs) if pairs.count() <= MOST_BROADCAST else pairs
    left, right = (among(texts, pairs.select(k), "doc").mapInArrow(_sets, "doc long, shingles array<long>")
                   .select(F.col("doc").alias(k), F.col("shingles").alias(f"{k}_set")) for k in "ab")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    return saved(right.join(few, "b").join(left, "a")
                 .where(100 * shared >= SIMILARITY_PERCENT * (F.size("a_set") + F.size("b_set") - shared)).select("a", "b"))


def _open_buckets(members: DataFrame, components: DataFrame | None) -> DataFrame:
    """Members (bucket, doc) of buckets with several components, with their ``label`` and the ``main`` one."""
    if components is None:
        labelled = members.select("bucket", "doc", F.col("doc").alias("label"))
    else:
        labelled = (members.select("bucket", "doc").join(components.withColumnRenamed("node", "doc"), "doc", "left")
                    .select("bucket", "doc", F.coalesce("component", "doc").alias("label")))
    tally = labelled.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"))
    mixed = (tally.groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("n"))
             .where("main.n < n").select("bucket", F.col("main.label").alias("main"), "n", (F.col("n") - F.col("main.n")).alias("others")))
    # dealt out by another value first, so that the join can split a bucket that holds many of the rows
    return saved(labelled.join(mixed.repartition(F.xxhash64("bucket")), "bucket"))


def _star_pairs(open_rows: DataFrame, turn: int) -> DataFrame:
    """Each bucket's members with one member outside its main component, another one in each turn."""
    drawn = F.min(F.struct(F.xxhash64("doc", F.lit(turn)).alias("draw"), "doc", "label")).alias("leader")
    leaders = open_rows.where("label != main").groupBy("bucket").agg(drawn).select("bucket", "leader.doc", "leader.label")
    leaders = leaders.select("bucket", F.col("doc").alias("leader"), F.col("label").alias("own")).repartition(F.xxhash64("leader"))
    pairs = open_rows.join(leaders, "bucket").where("label != own")
    return pairs.select(F.col("leader").alias("a"), F.col("doc").alias("b")).distinct()


def _alike(pairs: DataFrame, marks: DataFrame) -> DataFrame:
    """The pairs that sizes and bitmaps do not rule out."""
    for k in "ab":
        pairs = pairs.join(marks.select(F.col("doc").alias(k), F.col("size").alias(f"{k}_size"), F.col("bitmap").alias(f"{k}_map")), k)
    pairs = pairs.where(_similar_sizes(F.col("a_size"), F.col("b_size")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (_bitmaps(batch.column(f"{k}_map")) for k in "ab")
            sizes = batch.column("a_size").to_numpy() + batch.column("b_size").to_numpy()
            keep = pa.array(_close(a, b, sizes))
            yield pa.RecordBatch.from_arrays([batch.column(k).filter(keep) for k in "ab"], ["a", "b"])

    return pairs.mapInArrow(run, "a long, b long")


def _bitmaps(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _close(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether bitmaps differ in no more bits than similar sets of these sizes (their sum) may in shingles."""
    bits = np.bitwise_count(a ^ b).sum(1, dtype=np.int64)
    return (100 + SIMILARITY_PERCENT) * bits <= (100 - SIMILARITY_PERCENT) * sizes


def _block_pairs(batches: Iterator[pa.RecordBatch], first_only: bool) -> Iterator[pa.RecordBatch]:
    """Pairs of different components that may be similar, of rows sorted by (bucket, chunk, slice, target).

    A block's probes come first and are held, sorted by size; its targets stream past them.  With
    ``first_only`` each target is paired with one document of the smallest component alone.
    """
    block, parts, probes = None, [], None
    for batch in batches:
        keys = np.stack([batch.column(k).to_numpy() for k in range(4)], 1)
        doc, label, size = (batch.column(k).to_numpy() for k in range(4, 7))
        bitmap, found = _bitmaps(batch.column(7)), []
        turns = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        for low, high in zip([0, *turns], [*turns, len(doc)], strict=True) if len(doc) else ():
            if block != tuple(keys[low, :3]):
                block, parts, probes = tuple(keys[low, :3]), [], None
            rows = tuple(c[low:high] for c in (doc, label, size, bitmap))
            if keys[low, 3] == 0:
                parts.append(rows)
                continue
            if probes is None:
                columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
                by_size = np.argsort(columns[2], kind="stable")
                probes = [c[by_size] for c in columns]
            docs, labels, sizes, bitmaps = probes
            first = np.searchsorted(100 * sizes, SIMILARITY_PERCENT * rows[2])
            end = np.searchsorted(SIMILARITY_PERCENT * sizes, 100 * rows[2], "right")
            for d, c, n, m, i, j in zip(*rows, first, end, strict=True):
                near = np.flatnonzero((labels[i:j] != c) & _close(bitmaps[i:j], m, sizes[i:j] + n)) + i
                if first_only and len(near):
                    near = near[[labels[near].argmin()]]
                found.append(np.stack([np.minimum(docs[near], d), np.maximum(docs[near], d)]))
        pairs = np.concatenate([np.zeros((2, 0), np.int64), *found], 1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def _remaining_pairs(open_rows: DataFrame, marks: DataFrame, first_only: bool) -> DataFrame:
    """Pairs (a, b) between the documents outside a bucket's main component and all others of the
    bucket; with ``first_only`` one for each document and block."""
    rows = open_rows.join(marks, "doc").withColumns({
        "chunks": F.ceil(F.col("others") / BLOCK_ROWS).cast("int"), "slices": F.ceil(F.col("n") / BLOCK_ROWS).cast("int")})
    chunk, part = (F.pmod(F.xxhash64("doc", F.lit(k)), F.col(c)).cast("int") for k, c in ((1, "chunks"), (2, "slices")))
    rest = ["doc", "label", "size", "bitmap"]
    probes = rows.where("label != main").select(
        "bucket", chunk.alias("chunk"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.lit(0).alias("target"), *rest)
    targets = rows.select(
        "bucket", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), part.alias("slice"), F.lit(1).alias("target"), *rest)
    block = ("bucket", "chunk", "slice")
    return (probes.union(targets).repartition(*block).sortWithinPartitions(*block, "target")
            .mapInArrow(lambda batches: _block_pairs(batches, first_only), "a long, b long").distinct())


def similar_documents(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    ``component_id`` is the smallest id linked with the document, directly or over others.  Null and
    empty texts have no shingles and are linked with nothing, as are rows without an id, whose
    component is null.  Rows that repeat an id count as one document and share its component.
    """
    texts = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    counts = shingle_counts(texts.select("text"))
    indexed = saved(texts.mapInArrow(_indexed(counts), INDEXED))
    usable = indexed.where("size > 0 and doc is not null")

    leaders = usable.groupBy("size", "digest").agg(F.min("doc").alias("leader"), F.count(F.lit(1)).alias("n"))
    copies = saved(usable.join(leaders.where("n > 1").drop("n").repartition(F.xxhash64("leader")), ["size", "digest"])
                   .where("doc != leader").select(F.col("leader").alias("a"), F.col("doc").alias("b"), "size", "digest"))
    gone = copies.select(F.col("b").alias("doc"), "size", "digest")
    singles = usable.join(F.broadcast(gone) if gone.count() <= MOST_BROADCAST else gone, ["doc", "size", "digest"], "left_anti")
    entries = singles.select("doc", F.explode("entries").alias("bucket"))
    # copies share most of their entries: of buckets with the same documents one is enough
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("first"), F.bit_xor(F.xxhash64("doc")).alias("docs"))
    shared = shared.where("n > 1").groupBy("n", "first", "docs").agg(F.min("bucket").alias("bucket")).select("bucket")
    shared = saved(shared)
    members = saved(entries.join(
        F.broadcast(shared) if shared.count() <= MOST_BROADCAST else shared.repartition(F.xxhash64("bucket", F.lit(1))), "bucket"))

    marks, found, components = singles.select("doc", "size", "bitmap"), [copies.select("a", "b")], None
    for turn in range(STAR_ROUNDS + PARTNER_ROUNDS + 1):
        if turn:
            components = connected_components(reduce(DataFrame.union, found[1:]))
        members = _open_buckets(members, components)
        if turn == STAR_ROUNDS > 0:
            members = members.where("n > 2")  # pairs are done
        pairs = (_alike(_star_pairs(members, turn), marks) if turn < STAR_ROUNDS
                 else _remaining_pairs(members, marks, first_only=turn < STAR_ROUNDS + PARTNER_ROUNDS))
        found.append(_confirmed(_alike_at_length(pairs, indexed), texts))

    components = connected_components(reduce(DataFrame.union, found)).withColumnRenamed("node", "doc")
    return indexed.join(components, "doc", "left").select(
        F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("component", "doc").alias("component_id"))


def similar_documents_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of documents with nearly the same word sequences."""
    return similar_documents(read(spark, root, "documents"))
