"""Reading the corpus tables and cutting the lineage of long jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.session import checkpoint_root


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One corpus table under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read back from there.

    Later stages neither recompute it nor depend on the executors that made it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def without(documents: DataFrame, ids: DataFrame, most_broadcast: int = 1_000_000) -> DataFrame:
    """``documents`` but for the rows with a doc_id in ``ids``; rows without an id stay.

    The ids are counted first.  Up to a million of them are sent to all executors, so the texts
    need no shuffle; beyond that Spark joins both sides by id.
    """
    ids = saved(ids.select(F.col("doc_id").alias("gone")).distinct())
    gone = F.broadcast(ids) if ids.count() <= most_broadcast else ids
    return documents.join(gone, documents["doc_id"] == ids["gone"], "left_anti")


def among(rows: DataFrame, ids: DataFrame, column: str, most_broadcast: int = 1_000_000) -> DataFrame:
    """The ``rows`` whose ``column`` is one of ``ids`` (its first column).

    As in ``without``, up to a million ids are sent to all executors after counting them.
    """
    ids = saved(ids.select(F.col(ids.columns[0]).alias("wanted")).distinct())
    wanted = F.broadcast(ids) if ids.count() <= most_broadcast else ids
    return rows.join(wanted, rows[column] == ids["wanted"], "left_semi")
