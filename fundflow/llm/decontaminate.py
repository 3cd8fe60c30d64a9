"""Benchmark items in training texts: shared n-grams find passages, Smith-Waterman alignment scores them.

1.  The items' four-word runs are seeds.  A Bloom filter of fixed size carries them to the scan of
    the documents, which keeps the passages around possible seeds.
2.  A join with the seeds names the items.  One shared seed is enough, however common it is: the
    seeds that an edited copy keeps are those that all other copies hold too.
3.  Passage and item are aligned word by word.  Insertions, deletions and replaced words cost
    points, so edited copies still score high.

Many passages and items share a stock phrase and few other words.  Such pairs cannot reach the least
score, and the join of step 2 drops them before any text is attached: every seed carries a bit map of
its item's words, every passage one of its own, and a bit that the passage lacks is a missing word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.llm.tables import read, saved, without
from fundflow.llm.words import NOT_ALPHANUMERIC, blocks_of_words, ngrams

SEED_WORDS = 4
LEAST_SCORE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
FILTER_BITS = 25
WORD_BITS = 9


def _bit_map(hashes: np.ndarray) -> np.ndarray:
    """512 bits, as whole numbers, of which each word sets one."""
    held = np.zeros(2**WORD_BITS, bool)
    held[hashes >> np.uint64(64 - WORD_BITS)] = True
    return np.packbits(held).view(np.int64)


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in blocks_of_words(batch.column(1), NOT_ALPHANUMERIC):
            grams, items, lengths, maps = [], [], [], []
            for k, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                own = np.unique(ngrams(words.hashes[low:high], SEED_WORDS))
                grams.append(own)
                items += [batch.column(0)[words.first_text + k].as_py()] * len(own)
                lengths += [int(high - low)] * len(own)
                maps += [_bit_map(words.hashes[low:high])] * len(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.int64()), pa.array(lengths, pa.int32()), pa.array(np.concatenate(grams).view(np.int64)),
                 pa.array(maps, pa.list_(pa.int64()))],
                ["item", "length", "gram", "item_words"])


def _places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the filter that stand for each seed."""
    return grams >> np.uint64(64 - FILTER_BITS), grams & np.uint64(2**FILTER_BITS - 1)


def _filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of all seeds: 4 MB, whatever their number."""
    low = F.col("gram").bitwiseAND(2**FILTER_BITS - 1)
    places = F.explode(F.array(F.shiftrightunsigned("gram", 64 - FILTER_BITS), low)).alias("place")
    words = (seeds.select(places).groupBy(F.floor(F.col("place") / 32).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 32 as int))")).alias("bits"))).toArrow()
    bits = np.zeros(2**FILTER_BITS // 32, np.uint32)
    bits[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return bits


def _found(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    held = np.ones(len(grams), bool)
    for place in _places(grams):
        held &= (bits[place >> np.uint64(5)] >> (place & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0
    return np.flatnonzero(held)


def _passages(bits: np.ndarray, margin: int):
    """Scan of (doc, text): passages that may hold seeds, with ``margin`` words on either side."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in blocks_of_words(batch.column(1), NOT_ALPHANUMERIC):
                grams = ngrams(words.hashes, SEED_WORDS)
                hits = _found(bits, grams)
                owner = np.searchsorted(words.bounds, hits, "right") - 1
                inside = hits + SEED_WORDS <= words.bounds[owner + 1]
                hits, owner = hits[inside], owner[inside]
                out: tuple[list, ...] = ([], [], [], [], [])
                low = 0
                while low < len(hits):
                    near = (hits[low:] - hits[low] <= 2 * margin) & (owner[low:] == owner[low])
                    high = low + (int(np.argmin(near)) if not near.all() else len(near))
                    begin = max(int(hits[low]) - margin, int(words.bounds[owner[low]]))
                    end = min(int(hits[high - 1]) + SEED_WORDS + margin, int(words.bounds[owner[low] + 1]))
                    text = words.data[words.starts[begin] : words.ends[end - 1]].tobytes().decode("utf-8", "replace")
                    values = (batch.column(0)[words.first_text + int(owner[low])].as_py(),
                              begin - int(words.bounds[owner[low]]), text, np.unique(grams[hits[low:high]]).view(np.int64),
                              _bit_map(words.hashes[begin:end]))
                    for column, value in zip(out, values, strict=True):
                        column.append(value)
                    low = high
                kinds = (pa.int64(), pa.int32(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds, strict=True)],
                                                 ["doc", "first_word", "passage", "grams", "words"])

    return scan


def _align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment: its score, and how many words of each lie up to its end."""
    steps = np.arange(len(passage) + 1) * -GAP
    row, best = np.zeros(len(passage) + 1, np.int64), (0, 0, 0)
    for k, word in enumerate(item):
        new = np.zeros_like(row)
        new[1:] = np.maximum(row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP)
        np.maximum(new, 0, out=new)
        row = np.maximum.accumulate(new + steps) - steps  # gaps in the item: carried on along the passage
        end = int(row.argmax())
        best = max(best, (int(row[end]), end, k + 1), key=lambda x: x[0])
    return best


def _scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hashes(texts: pa.Array) -> list[np.ndarray]:
        return [w.hashes[a:b] for w in blocks_of_words(texts, NOT_ALPHANUMERIC)
                for a, b in zip(w.bounds[:-1], w.bounds[1:], strict=True)]

    for batch in batches:
        scores, firsts, lasts = [], [], []
        offsets = batch.column(2).to_numpy()
        for offset, passage, item in zip(offsets, hashes(batch.column(3)), hashes(batch.column(4)), strict=True):
            enough = np.isin(item, passage).sum() >= LEAST_SCORE * len(item)
            score, end, item_end = _align(passage, item) if enough else (0, 0, 0)
            _, length, _ = _align(passage[:end][::-1], item[:item_end][::-1]) if score else (0, 0, 0)
            scores.append(score / (MATCH * len(item)))
            firsts.append(offset + end - length)
            lasts.append(offset + end - 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(scores, pa.float64()), pa.array(firsts, pa.int32()), pa.array(lasts, pa.int32())],
            ["doc_id", "item_id", "score", "first_word", "last_word"])


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, first_word, last_word): documents that hold a benchmark item, or most of it.

    ``score`` is the alignment's share of a perfect copy's points, 0.5 at least; the words are those
    of the best aligned passage, counted from 0 without punctuation.  Null and empty texts, rows
    without an id and items of fewer than four words match nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item"), F.col("text").alias("item_text")).where("item is not null")
    seeds = saved(items.mapInArrow(_seeds, "item long, length int, gram long, item_words array<long>").distinct())
    margin = seeds.agg(F.max("length")).first()[0] or 0
    texts = documents.select(F.col("doc_id").cast("long").alias("doc"), "text").where("doc is not null")
    passages = saved(texts.mapInArrow(_passages(_filter(seeds), margin),
                                      "doc long, first_word int, passage string, grams array<long>, words array<long>"))

    found = passages.select("doc", "first_word", "words", F.explode("grams").alias("gram"))
    missing = sum(F.bit_count(F.col("item_words")[k].bitwiseAND(F.bitwise_not(F.col("words")[k]))) for k in range(2**WORD_BITS // 64))
    enough = missing <= (1 - LEAST_SCORE) * F.col("length")
    pairs = found.join(seeds, "gram").where(enough).select("doc", "first_word", "item").distinct()
    aligned = (pairs.join(passages.drop("grams", "words"), ["doc", "first_word"]).join(items, "item")
               .select("doc", "item", "first_word", "passage", "item_text")
               .mapInArrow(_scored, "doc_id long, item_id long, score double, first_word int, last_word int"))
    best = F.max(F.struct("score", (-F.col("first_word")).alias("order"), "first_word", "last_word")).alias("best")
    return (aligned.where(F.col("score") >= LEAST_SCORE).groupBy("doc_id", "item_id").agg(best)
            .select("doc_id", "item_id", "best.score", "best.first_word", "best.last_word"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item."""
    return without(documents, leaked_items(documents, benchmark))


def leaked_items_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the alignment's score."""
    return leaked_items(read(spark, root, "documents"), read(spark, root, "benchmark"))
