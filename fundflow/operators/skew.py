"""Joins that stay balanced when a few keys carry a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys that hold more than ``share`` of all rows.

    There are fewer than ``1 / share`` of them, however many rows there are, so the result can be
    broadcast.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return counts.where(F.col("_n") > total * share).select(key)


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    salt_of: str,
    share: float = 0.001,
    salts: int = 64,
) -> DataFrame:
    """``left LEFT JOIN right ON left_key = right_key`` with hot keys split over ``salts`` tasks.

    Hot keys (more than ``share`` of the left rows) are found first.  Their left rows
    get a salt from a hash of ``salt_of``, and their right rows are copied once
    per salt; all other keys keep salt 0.  The join then runs on (key, salt),
    so a hot key's rows are spread over ``salts`` tasks instead of one.  The
    result equals the plain left join, row for row.
    """
    hot = F.broadcast(hot_keys(left, left_key, share).withColumn("_hot", F.lit(True)))
    lk = left.join(hot, left_key, "left")
    lk = lk.withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(F.col(salt_of)), F.lit(salts)))
                       .otherwise(F.lit(0))).drop("_hot")
    hot_r = hot.withColumnRenamed(left_key, "_hk")
    rk = right.join(hot_r, right[right_key] == hot_r["_hk"], "left").drop("_hk")
    rk = rk.withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                                          .otherwise(F.array(F.lit(0))))).drop("_hot")
    cond = (lk[left_key] == rk[right_key]) & (lk["_salt"] == rk["_salt"])
    return lk.join(rk, cond, "left").drop(lk["_salt"]).drop(rk["_salt"])
