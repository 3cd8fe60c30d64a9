"""The cheque state table: one row per cheque with its latest clearing status.

:func:`cheque_status` computes the state over any set of days in one
aggregation.  :func:`merge_cheque_days` maintains the same state incrementally
for the daily run: each day's rows are merged in business-day order into a
new version of the state, a log records the merged days, a day already merged
is never merged again, and a stopped run resumes from the first unmerged day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions import strip
from fundflow.sources.tables import delivered_days, read_table

STATE_SCHEMA = ("track_no string, first_day string, last_day string, days_seen bigint, status string, "
                "amount decimal(20,0)")


def _latest(cols: tuple[str, ...] = ("business_date", "ChqFinalStat", "Amount")):
    # struct order is field by field with NULL lowest, so max() picks the row of the
    # latest day and, among that day's rows, the greatest (status, amount)
    return F.max(F.struct(*cols))


def cheque_status(cheques: DataFrame) -> DataFrame:
    """One row per trimmed tracking number: first and last day, days seen, status and amount of
    the row on the last day (ties: greatest status, then amount)."""
    rows = cheques.select(strip("OrderTrackNo").alias("track_no"), "business_date", "ChqFinalStat", "Amount")
    agg = rows.groupBy("track_no").agg(
        F.min("business_date").alias("first_day"),
        F.max("business_date").alias("last_day"),
        F.countDistinct("business_date").alias("days_seen"),
        _latest().alias("r"),
    )
    return agg.select("track_no", "first_day", "last_day", "days_seen",
                      F.col("r.ChqFinalStat").alias("status"), F.col("r.Amount").alias("amount"))


def cheque_status_report(spark: SparkSession, root: str) -> DataFrame:
    """The cheque state over every day of the clearing snapshots."""
    return cheque_status(read_table(spark, root, "cheques"))


def _merge_day(state: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    day = cheque_status(day_rows)
    if state is None:
        return day
    s = state.alias("s")
    d = day.alias("d")
    j = s.join(d, F.col("s.track_no") == F.col("d.track_no"), "full")
    newer = F.col("d.track_no").isNotNull() & (
        F.col("s.track_no").isNull() | (F.col("d.last_day") >= F.col("s.last_day")))
    return j.select(
        F.coalesce("s.track_no", "d.track_no").alias("track_no"),
        F.least("s.first_day", "d.first_day").alias("first_day"),
        F.greatest("s.last_day", "d.last_day").alias("last_day"),
        (F.coalesce("s.days_seen", F.lit(0)) + F.coalesce("d.days_seen", F.lit(0))).alias("days_seen"),
        F.when(newer, F.col("d.status")).otherwise(F.col("s.status")).alias("status"),
        F.when(newer, F.col("d.amount")).otherwise(F.col("s.amount")).alias("amount"),
    )


LOG_SCHEMA = "business_date string, merge int"


def _merge_log(spark: SparkSession, state_dir: str) -> dict[str, int]:
    """The merged days, each with the number of the merge that took it in; empty before the first merge."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{state_dir}/log")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["business_date"]: r["merge"] for r in log.collect()}


def read_state(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The cheque state after the last finished merge, or None before the first one."""
    merged = _merge_log(spark, state_dir)
    return spark.read.parquet(f"{state_dir}/versions/merge={max(merged.values())}") if merged else None


def merge_cheque_days(spark: SparkSession, root: str, state_dir: str,
                      days: Iterable[str] | None = None, days_per_merge: int = 31) -> DataFrame:
    """Merge each not-yet-merged day of the cheque snapshots into the state under ``state_dir``.

    Days missing from the log are merged in ascending order, ``days_per_merge`` at a time.  A day
    that comes in after later ones still counts: it adds to the first day and the days seen, while
    the status stays that of the latest day.  Merging a day again changes nothing.  Each merge
    writes a complete new state version under its own number, then appends its days to the log: a
    run stopped between the two redoes (overwrites) that version on restart.
    """
    cheques = read_table(spark, root, "cheques")
    wanted = sorted(set(days) if days is not None else
                    (r[0] for r in cheques.select("business_date").distinct().collect()))
    merged = _merge_log(spark, state_dir)
    pending = [d for d in wanted if d not in merged]
    state = read_state(spark, state_dir)
    step = max(1, days_per_merge)
    for number, i in enumerate(range(0, len(pending), step), max(merged.values(), default=0) + 1):
        chunk = pending[i:i + step]
        new_state = _merge_day(state, cheques.where(F.col("business_date").isin(chunk)))
        path = f"{state_dir}/versions/merge={number}"
        new_state.write.mode("overwrite").parquet(path)
        spark.createDataFrame([(d, number) for d in chunk], LOG_SCHEMA).write.mode("append").parquet(f"{state_dir}/log")
        state = spark.read.parquet(path)
    return state if state is not None else spark.createDataFrame([], STATE_SCHEMA)


def cheque_status_merge_run(spark: SparkSession, root: str) -> DataFrame:
    """The incremental state job over every day of the snapshots, into a fresh state folder under
    the session's checkpoint directory; returns the state after the last merged day."""
    from fundflow.session import run_folder

    return merge_cheque_days(spark, root, run_folder(spark, "cheque_status_merge_run"))


def cheque_status_merge_restart(spark: SparkSession, root: str) -> DataFrame:
    """A rehearsal of a merge that stops half-way: returns the state after the restart.

    Every second day is merged first.  The restart merges the days left, which come in late, and at
    last the first day is sent once more, which changes nothing.
    """
    from fundflow.session import run_folder

    state_dir = run_folder(spark, "cheque_status_merge_restart")
    days = sorted(r["business_date"] for r in delivered_days(spark, root, "cheques").collect())
    merge_cheque_days(spark, root, state_dir, days[::2])
    merge_cheque_days(spark, root, state_dir)
    return merge_cheque_days(spark, root, state_dir, days[:1])
