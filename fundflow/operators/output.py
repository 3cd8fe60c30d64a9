"""Writing day-partitioned Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def written_days(spark: SparkSession, path: str, by: str = "business_date") -> set[str]:
    """The days that the table at ``path`` has a partition for; none if there is no table."""
    try:
        rows = spark.read.schema(f"{by} string").parquet(path).distinct().collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()
    return {r[by] for r in rows}


def write_days(df: DataFrame, path: str, append: bool = False, days: Sequence[str] = (), by: str = "business_date") -> None:
    """Write ``df`` as Parquet partitioned by the day column ``by``.

    Overwrites replace only the days present in ``df`` (dynamic partition
    overwrite).  Rows are first rebalanced by day: adaptive execution merges
    small partitions and splits large ones, so each day lands in a few
    well-sized files instead of one file per task and day.

    Each of ``days`` also gets a row that holds the day alone.  This mark makes the
    writer replace a day that has no rows (any more), and records that the day was
    done.  Readers have to pass over it.
    """
    if days:
        marks = df.sparkSession.createDataFrame([(d,) for d in days], f"{by} string")
        df = df.unionByName(marks, allowMissingColumns=True)
    writer = df.hint("rebalance", by).write.partitionBy(by)
    if append:
        writer.mode("append").parquet(path)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
