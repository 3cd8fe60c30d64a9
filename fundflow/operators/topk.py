"""Exact top-k per group without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread_col: str,
    spread: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    Two rounds: rows are first ranked within (group, hash(spread_col) % spread)
    and only each sub-group's first ``k`` survive; the survivors (at most
    ``k * spread`` per group) are ranked again per group.  The result is exact,
    and no task ever sorts more than a slice of one group, so a day with a very
    large number of parties does not land in a single task.
    """
    sub = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(spread))
    w1 = Window.partitionBy(*group_cols, sub).orderBy(*order)
    candidates = df.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
