"""Weighted rendezvous hashing: records keep their shard when the number of shards changes.

Every record draws a number for every shard and goes to the shard with the best one.  A new shard
can only win records for itself, and takes about its share of the weight from all others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.llm.tables import read, saved

RUNS = 1024


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, of a record ``key``; shards get records by their weight.

    -ln(u) / weight is smallest for shard i with the chance weight i / sum of weights.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    draws = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
        draws.append(F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def record_key(key: str = "doc_id", text: str = "text") -> Column:
    """The id; a record without one is known by the checksum of its text."""
    return F.coalesce(F.col(key).cast("long"), F.crc32(F.coalesce(F.col(text), F.lit(""))))


def shard_documents(documents: DataFrame, weights: Sequence[float], column: str = "shard") -> DataFrame:
    """``documents`` with the shard of each row in ``column`` (which replaces a column of that name).

    Repeated rows share a shard.  No row is shuffled.
    """
    return documents.withColumn(column, shard_of(record_key(), weights))


def number_slots(records: DataFrame) -> DataFrame:
    """``records`` with ``slot``: a place within the row's ``shard``, from 0 without gaps.

    Each shard is cut into runs by a hash of the record, so that a shard of any size is numbered
    by many tasks: a row's slot is the size of the runs before its own plus its place in it.
    """
    order = [c for c in records.columns if c != "shard"]
    rows = saved(records.withColumn("_run", F.pmod(F.xxhash64(*order), F.lit(RUNS)).cast("int")))
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "_run").agg(F.count(F.lit(1)).alias("_n"))
              .select("shard", "_run", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("shard", "_run").orderBy(*order))
    return (rows.withColumn("_place", place).join(starts, ["shard", "_run"])
            .select(*records.columns, (F.col("_start") + F.col("_place") - 1).alias("slot")))


def shard_manifest(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Where every document goes: its size, checksum, shard and slot, and its shard if one more is added.

    ``size`` is the UTF-8 length of the text plus 1; a null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = record_key()
    placed = number_slots(documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), shard_of(key, [1.0] * shards).alias("shard"),
        shard_of(key, [1.0] * (shards + 1)).alias("grown_shard")))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def shard_manifest_report(spark: SparkSession, root: str) -> DataFrame:
    """All documents dealt over eight shards of equal weight."""
    return shard_manifest(read(spark, root, "documents"))
