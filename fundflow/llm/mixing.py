"""Mixing sources to target weights: whole copies of documents drawn by pivotal rounding.

A source that is to give r times its words takes every document floor(r) times, and once more with
the remaining chance.  Those chances are rounded in pairs: one document hands mass (chance times
size) to the other until one of them is certain, in a random direction that keeps every chance
right on average.  So the words taken stay within one document of the target, however many
documents there are.  Blocks of documents are folded side by side; what each leaves open goes on to
the next level of a tree, until one document per source is left.  Long documents go first, so the
ones left open are short.  Equal rows enter as one with their number: all but a fraction of one extra
copy is certain for them together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.llm.tables import read, saved

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BLOCK = 64
RUN = 10_000
DONE = ("id", "print", "words", "rows", "sure")
UNIT = tuple(f"unit.{c}" for c in (*DONE, "size", "mass"))


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, documents, target) from rows of (source, size).

    Sources in order of their code points, null last, take the weights in turn and share the whole
    size by them.  A source gives at most ``most`` times its size, and the others share the excess
    by weight.  That makes a target min(most * size, level * weight), and the level is the largest
    that any number of full sources, taken by size over weight, would leave to the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(place - 1, F.lit(len(weights))) + 1)
    full = Window.orderBy(F.col("_most") / F.col("_weight"), "_place").rowsBetween(Window.unboundedPreceding, -1)
    rest = full.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("_most").over(full), F.lit(0))) / F.sum("_weight").over(rest)
    return (sources.withColumns({"_place": place, "_weight": weight, "_most": F.col("source_size") * most})
            .withColumn("_level", level)
            .withColumn("target", F.least(F.col("_most").cast("double"), F.max("_level").over(every) * F.col("_weight")))
            .select("source", "source_size", "documents", "target"))


def _draw(number: Column) -> Column:
    """A number from 0 to 1 that depends on ``number`` alone."""
    return F.shiftrightunsigned(F.xxhash64(number), 11) / F.lit(float(2**53))


def _pair(state: Column, unit: Column) -> Column:
    """One step of the fold: the open document and the next one pass mass until one of them is certain."""
    held = state["open"]
    room_held, room_unit = held["size"] - held["mass"], unit["size"] - unit["mass"]
    gain_held, gain_unit = F.least(room_held, unit["mass"]), F.least(room_unit, held["mass"])
    to_held = unit["draw"] * (gain_held + gain_unit) < gain_unit
    both = held["mass"] + unit["mass"]

    def left(who: Column, mass: Column) -> Column:
        return who.withField("mass", mass)

    def step(done: Column, extra: int, still: Column) -> Column:
        return F.struct(still.alias("open"), F.concat(state["done"], F.array(
            F.struct(*(done[c].alias(c) for c in DONE), F.lit(extra).alias("extra")))).alias("done"))

    return (F.when(to_held & (room_held <= unit["mass"]), step(held, 1, left(unit, unit["mass"] - room_held)))
            .when(to_held, step(unit, 0, left(held, both)))
            .when(room_unit <= held["mass"], step(unit, 1, left(held, held["mass"] - room_unit)))
            .otherwise(step(held, 0, left(unit, both))))


def _drawn(documents: DataFrame, seed: int) -> DataFrame:
    """(id, print, source, words, rows, source_size, target, whole, more), a row for all equal documents.

    Each of the ``rows`` documents is taken ``whole`` times, and ``more`` of them once again.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("id"), F.col("source").cast("string").alias("source"),
                            word_count(F.col("text")).alias("words"), F.xxhash64("text").alias("print"))
    docs = saved(docs.groupBy("id", "source", "words", "print").agg(F.count(F.lit(1)).alias("rows")))
    targets = saved(source_targets(docs.select("source", (F.col("words") * F.col("rows")).alias("size"))))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = targets.withColumns({"whole": F.floor(ratio).cast("int"), "chance": ratio - F.floor(ratio)})
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    shares = targets.select(F.col("source").alias("_source"), "documents", "chance")
    size = F.greatest("words", F.lit(1)).cast("double")
    extra = F.col("rows") * F.col("chance")
    units = docs.join(shares, same_source).withColumn("sure", F.floor(extra)).select(
        "source", "documents", F.struct(*DONE, size.alias("size"), (size * (extra - F.col("sure"))).alias("mass")).alias("unit"))

    largest = targets.agg(F.max("documents")).first()[0] or 1
    decided = []
    for level in range(1, max(1, math.ceil(math.log(largest, BLOCK))) + 1):
        number = F.xxhash64("unit.id", "unit.print", F.lit(seed), F.lit(level))
        blocks = F.ceil(F.col("documents") / F.lit(float(BLOCK**level)))
        queue = F.sort_array(F.collect_list(F.struct(
            (-F.col("unit.size")).alias("order"), number.alias("number"), _draw(number).alias("draw"), *UNIT)))
        queues = units.groupBy("source", "documents", F.pmod(number, blocks).alias("block")).agg(queue.alias("queue"))
        none = F.expr("cast(array() as array<struct<id: bigint, print: bigint, words: bigint, rows: bigint, sure: bigint, extra: int>>)")
        start = F.struct(F.element_at("queue", 1).alias("open"), none.alias("done"))
        folded = saved(queues.select("source", "documents", F.aggregate(
            F.slice("queue", 2, F.size("queue")), start, _pair).alias("state")))
        decided.append(folded.select("source", F.explode("state.done").alias("unit")).select("source", "unit.*"))
        units = folded.select("source", "documents", F.struct(*(f"state.open.{c.removeprefix('unit.')}" for c in UNIT)).alias("unit"))
    draw = _draw(F.xxhash64("unit.id", "unit.print", F.lit(seed)))
    last = F.when(draw * F.col("unit.size") < F.col("unit.mass"), 1).otherwise(0)
    extras = units.select("source", *(f"unit.{c}" for c in DONE), last.alias("extra"))
    for part in decided:
        extras = extras.unionByName(part)
    totals = targets.select(F.col("source").alias("_source"), "source_size", "target", "whole")
    return extras.join(totals, same_source).select(
        "id", "print", "source", "words", "rows", "source_size", "target", "whole", (F.col("sure") + F.col("extra")).alias("more"))


def draw_copies(documents: DataFrame, seed: int = 0) -> DataFrame:
    """(id, print, source, words, source_size, target, copies), a row for every document.

    ``print`` is a hash of the text, which tells rows that repeat an id or have none apart.

    A null text has no words.  Documents without words take part as if they had one, and add none.
    Draws depend on ids, texts and the seed alone, so a rerun takes the same copies.
    """
    drawn = _drawn(documents, seed)
    # long runs of equal rows are listed by several tasks
    runs = drawn.where(F.col("rows") > RUN).withColumn("first", F.explode(F.sequence(F.lit(1), "rows", F.lit(RUN)))).repartition("print", "first")
    listed = drawn.where(F.col("rows") <= RUN).withColumn("first", F.lit(1).cast("long")).unionByName(runs)
    number = F.explode(F.sequence("first", F.least("rows", F.col("first") + RUN - 1))).alias("number")
    return listed.select("*", number).select(
        "id", "print", "source", "words", "source_size", "target", (F.col("whole") + (F.col("number") <= F.col("more")).cast("int")).alias("copies"))


def mix_documents(documents: DataFrame, seed: int = 0) -> DataFrame:
    """``documents`` with every row as often as the mix takes it: not at all, or up to three times.

    Rows that are equal in id and text all get the largest number drawn for one of them.
    """
    copies = F.col("whole") + (F.col("more") > 0).cast("int")
    drawn = _drawn(documents, seed).groupBy(F.col("id").alias("_id"), F.col("print").alias("_print")).agg(F.max(copies).alias("_copies"))
    rows = documents.select(F.struct("*").alias("_row"))
    same = F.col("_row.doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("_row.text") == F.col("_print"))
    kept = rows.join(drawn.where("_copies > 0"), same)
    return kept.select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")


def source_mix_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it, copies counted."""
    return draw_copies(read(spark, root, "documents")).select(
        F.col("id").alias("doc_id"), F.col("words").alias("size"), "source_size", "target",
        (F.col("copies") * F.col("words")).alias("taken"))
