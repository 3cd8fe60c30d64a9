"""Repeated passages: sentences and lines are hashed, and all but their first occurrence are removed.

A unit is a stretch of text without a line break or sentence end.  Units that read alike in lower
case and without punctuation have one digest.  The first occurrence of a digest, by document id and
then by place, stays; later ones are marked.  Neighbouring marked units form a passage.  It is
removed whole if it is long enough; of a shorter one only whole lines go, so a stock phrase within a
line of other text is left alone.

Stretches of fewer than three words say little alone.  Neighbouring ones, such as the cells of a
table, are one unit together.  One or two words alone, such as an answer in a form, repeat only
beside the same unit as before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.llm.tables import read, saved

LINE = re.compile(r"[^\n]+")
UNIT = re.compile(r"([^\n.!?]+)[.!?]*")
WORD = re.compile(r"\w+")
UNIT_WORDS = 3
PASSAGE_WORDS = 20


def _lines(text: str) -> list[list[tuple[int, int, list[str]]]]:
    """(start, end, words) of the units of every line; neighbouring lines of short stretches are one.

    A stretch without letters and digits has its signs as words.
    """
    lines: list[list[tuple[int, int, list[str]]]] = []
    after_cells = False
    for line in LINE.finditer(text):
        units: list[tuple[int, int, list[str]]] = []
        after_short = False
        for stretch in UNIT.finditer(text, *line.span()):
            if words := WORD.findall(stretch[1].lower()) or stretch[1].split():
                short = len(words) < UNIT_WORDS
                _add(units, (stretch.start(), stretch.end(), words), short and after_short)
                after_short = short
        if units:
            cells = after_short and len(units) == 1
            if cells and after_cells:
                _add(lines[-1], units[0], True)
            else:
                lines.append(units)
            after_cells = cells
    return lines


def _add(units: list[tuple[int, int, list[str]]], unit: tuple[int, int, list[str]], to_last: bool) -> None:
    if to_last:
        start, _, words = units[-1]
        words.extend(unit[2])
        units[-1] = (start, unit[1], words)
    else:
        units.append(unit)


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: tuple[list, ...] = tuple([] for _ in range(9))
        for doc, text, text_hash in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
            first, before = 0, []
            for units in _lines(text.as_py() or ""):
                last = first + len(units) - 1
                for place, (start, end, words) in enumerate(units, first):
                    beside = units[1][2] if place == first < last else before
                    alike = " ".join(words if len(words) >= UNIT_WORDS else [*beside, "\n", *words])
                    digest = int.from_bytes(blake2b(alike.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
                    for column, value in zip(rows, (doc, place, start, end, len(words), first, last, digest, text_hash), strict=True):
                        column.append(value)
                    before = words
                first = last + 1
            if len(rows[0]) > 100_000:
                yield _unit_batch(rows)
                rows = tuple([] for _ in range(9))
        yield _unit_batch(rows)


def _unit_batch(rows: tuple[list, ...]) -> pa.RecordBatch:
    kinds = (pa.int64(), *[pa.int32()] * 6, pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds, strict=True)],
                                      ["doc", "place", "start", "end", "words", "line_first", "line_last", "digest", "text_hash"])


def repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, end, words, first_doc_id): every passage that repeats earlier text.

    ``start`` and ``end`` (exclusive) are code points of the original text, and ``first_doc_id`` is
    the smallest document in which part of the passage stands first.  ``words`` tells long passages
    from single stock lines.  Null and empty texts have no passages; rows without an id are left
    alone.  ``text_hash`` tells the texts of a repeated id apart.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc"), "text", F.xxhash64("text").alias("text_hash")).where("doc is not null")
    units = saved(texts.mapInArrow(_units, "doc long, place int, start int, end int, words int, "
                                         "line_first int, line_last int, digest long, text_hash long"))
    first = F.min(F.struct("doc", "place")).alias("first")
    repeated = units.groupBy("digest").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    # Dealt by place first, so that the join shuffles both sides and can split a very common line.
    later = units.join(repeated.repartition("first"), "digest").where(F.struct("doc", "place") != F.col("first"))
    run = F.col("place") - F.dense_rank().over(Window.partitionBy("doc", "text_hash").orderBy("place"))
    whole = Window.partitionBy("doc", "text_hash", "run")
    long = F.sum("words").over(whole) >= PASSAGE_WORDS
    lines = (F.col("line_first") >= F.min("place").over(whole)) & (F.col("line_last") <= F.max("place").over(whole))
    removed = later.withColumn("run", run).withColumn("removed", long | lines).where("removed").withColumn("run", run)
    return (removed.groupBy("doc", "text_hash", "run")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words"),
                 F.min("first.doc").alias("first_doc_id"))
            .select(F.col("doc").alias("doc_id"), "text_hash", "start", "end", "words", "first_doc_id"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for text, spans in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
            text, parts, at = text.as_py() or "", [], 0
            for span in spans:
                parts.append(text[at : span["start"]])
                at = span["end"]
            kept.append("".join([*parts, text[at:]]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), batch.column(2)],
                                         ["doc_id", "text", "removed"])


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """(doc_id, text, removed) of every document that loses text.

    ``removed`` lists the cut passages by place, as ``repeated_passages`` gives them; the new
    ``text`` is the original without them.  All other documents stay as they are.
    """
    spans = repeated_passages(documents).groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "words", "first_doc_id"))).alias("removed"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    rows = texts.join(spans, ["doc_id", "text_hash"]).select("doc_id", "text", "removed")
    return rows.mapInArrow(_cut, rows.schema)


def repeated_passages_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document that repeats text of an earlier one, without the repeated passages."""
    return remove_repeated_passages(read(spark, root, "documents"))
