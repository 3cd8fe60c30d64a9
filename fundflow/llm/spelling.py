"""Spelling variants: rare words that differ by one letter from a much more common word.

1.  Words are counted over all documents, first within each task.
2.  A word becomes a vector of letter counts.  One edit changes its squared length by at most two:
    one letter more or less is a distance of 1, another letter in its place a distance of 2.
3.  Words are dealt into blocks of equal length and equal numbers of letters from each of a few
    groups.  One edit leads to the same block or to one of a few adjacent ones, so a word visits only
    those.  NumPy multiplies the counts of a block's words with those of its visitors; the pairs at
    most two apart are compared letter by letter.
4.  Each word gets the most common of its near words as its form, if that is common enough, and the
    last of the forms that follow from there as its root.

Large blocks are split, so no task has to hold more than a bounded number of words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundflow.llm.tables import saved

# A to Z, and the Latin letters from U+00C0 to U+00FF.
LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
# A form is at least this many times as common as the word.
TIMES = 5

COLUMNS = 32
GROUPS = 6
# Counted words that a task holds before it passes them on.
TASK_WORDS = 500_000
BLOCK_LETTERS = 1 << 16
SLICE_ROWS = 1024

_WORD = re.compile(f"[{LETTERS}]+")


def _counts(min_letters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            long = [(w, n) for w, n in counts.items() if len(w) >= min_letters]
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in long], pa.string()), pa.array([n for _, n in long], pa.int64())], ["word", "n"])

        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                # bytes.lower changes A to Z only
                lower = (text.as_py() or "").encode().lower().decode()
                counts.update(map(itemgetter(0), _WORD.finditer(lower)))
                if len(counts) > TASK_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    return run


def count_words(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the words of all texts in ``documents`` with at least ``min_letters`` letters and ``min_count`` uses.

    A word is a longest run of ``LETTERS``; A to Z count in lower case.  Null texts have no words.
    """
    counted = documents.select("text").mapInArrow(_counts(min_letters), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _letter_counts(words: list[str]) -> np.ndarray:
    """How often each word has the letters of each column.  A letter's code point gives its column."""
    out = np.zeros((len(words), COLUMNS), np.int64)
    for row, word in zip(out, words, strict=True):
        row += np.bincount(np.frombuffer(word.encode("utf-32-le"), np.uint32) % COLUMNS, minlength=COLUMNS)
    return out


def _blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word in its own block and, as a visitor, in the adjacent blocks that hold words with one
    letter less, or with a letter of a later group in place of one of an earlier group."""
    steps = np.eye(GROUPS, dtype=np.int64)
    moves = np.array([np.zeros(GROUPS, np.int64), *-steps,
                      *(steps[h] - steps[g] for g in range(GROUPS) for h in range(g + 1, GROUPS))])
    for batch in batches:
        counts = _letter_counts(batch.column(0).to_pylist())
        groups = np.stack([counts[:, g::GROUPS].sum(1) for g in range(GROUPS)], 1)
        targets = groups[:, None] + moves
        word, move = np.nonzero((targets >= 0).all(2))
        yield pa.RecordBatch.from_arrays(
            [pa.array([t.tobytes() for t in targets[word, move].astype(np.int32)], pa.binary()), pa.array(move > 0),
             *(c.take(pa.array(word)) for c in batch.columns)], ["block", "visits", "word", "n"])


def _one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one other letter, or by one more letter in ``long``."""
    width = short.shape[1]
    if long.shape[1] == width:
        return (short != long).sum(1) == 1
    if not width:
        return np.ones(len(short), bool)
    other = short != long[:, :-1]
    start = np.where(other.any(1), other.argmax(1), width)
    return ((short == long[:, 1:]) | (np.arange(width) < start[:, None])).all(1)


class _Words:
    """Words of one length: as text, with their uses, letters and letter counts."""

    def __init__(self, words: list[str], n: np.ndarray):
        self.words, self.n = np.array(words, object), n
        self.letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
        self.counts = _letter_counts(words).astype(np.float64)
        self.norms = (self.counts**2).sum(1)

    def near(self, others: _Words, later: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Places (own, other) of words one edit apart; with ``later``, only of others after the own one."""
        found = []
        for low in range(0, len(others.words), SLICE_ROWS):
            part = slice(low, low + SLICE_ROWS)
            squares = self.norms[:, None] + others.norms[part] - 2 * self.counts @ others.counts[part].T
            own, other = np.nonzero(squares <= 2)
            own, other = (x[own < other + low] if later else x for x in (own, other))
            good = _one_edit(self.letters[own], others.letters[other + low])
            found.append((own[good], other[good] + low))
        own, other = zip(*found, strict=True)
        return np.concatenate(own), np.concatenate(other)


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, near, near_n) both ways for every pair found, of rows sorted by block, chunk and visits.

    The words at home in a chunk come first and are held; visitors stream past them.
    """
    place, home, parts = None, None, []
    for batch in batches:
        keys = list(zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True))
        words, n = batch.column(3).to_pylist(), batch.column(4).to_numpy()
        lengths = [len(w) for w in words]
        turns = [k for k in range(1, len(keys)) if keys[k] != keys[k - 1] or lengths[k] != lengths[k - 1]]
        pairs: list[tuple[np.ndarray, ...]] = []
        for low, high in zip([0, *turns], [*turns, len(keys)], strict=True) if keys else ():
            *here, visits = keys[low]
            if here != place:
                place, home, parts = here, None, []
            new = _Words(words[low:high], n[low:high])
            met = [(part, False) for part in parts] if visits else [(part, False) for part in parts] + [(new, True)]
            for part, same in met:
                own, other = part.near(new, later=same)
                pairs += [(part.words[own], new.words[other], new.n[other]), (new.words[other], part.words[own], part.n[own])]
            if not visits:
                parts.append(new)
        columns = [np.concatenate(c) for c in zip(*pairs, strict=True)] or [np.zeros(0, object)] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)], ["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): for each of ``words`` (word, n; no word twice) those that one inserted, deleted or
    replaced letter turns it into."""
    rows = saved(words.where("word != ''").select("word", F.col("n").cast("long").alias("n"))
                 .mapInArrow(_blocks_of, "block binary, visits boolean, word string, n long"))
    full = (rows.where("not visits").groupBy("block").agg(F.ceil(F.sum(F.length("word")) / BLOCK_LETTERS).cast("int").alias("chunks"))
            .where("chunks > 1"))
    own = F.pmod(F.xxhash64("word"), F.col("chunks")).cast("int")
    last = F.when(F.col("visits"), F.col("chunks") - 1).otherwise(own)
    dealt = (rows.join(full, "block", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
             .select("block", F.explode(F.sequence(F.lit(0), last)).alias("chunk"), "visits", "word", "n", own.alias("own")))
    # a word at home in a later chunk visits the earlier ones, so that each pair meets once
    placed = dealt.select("block", "chunk", (F.col("visits") | (F.col("chunk") < F.col("own"))).alias("visits"), "word", "n")
    return (placed.repartition("block", "chunk").sortWithinPartitions("block", "chunk", "visits", F.length("word"))
            .mapInArrow(_near_words, "word string, near string, near_n long"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each (word, form): the last of the forms that follow from the word."""
    roots = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(further, "root", "left").select("word", "root", "next"))
        if moved.where("next is not null").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every row of ``words`` (word, n).

    ``form`` is the most common near word (of several the first by code point), if it is at least
    ``times`` as common as the word, else null.  ``root`` is the last of the forms that follow from the
    word, or the word itself.  ``n_near`` counts the near words.  Rows that repeat a word count as one
    with all their uses; rows without a word are left out.
    """
    words = saved(words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")))
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    common = -F.col("best.less") >= times * F.col("n")
    rows = saved(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.form")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n")))
    return rows.join(_roots(rows.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
