"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) and quantiles
the Greenwald-Khanna summaries of ``percentile_approx``; both are mergeable
partial aggregates, so each task keeps a small fixed-size sketch per group and
only sketches are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.functions import account_cut, strip
from fundflow.operators.output import write_days
from fundflow.plans.flow_jobs import daily_ledger_corrected_report
from fundflow.rules import Rules
from fundflow.session import run_folder
from fundflow.sources.tables import load_sources, read_table

# the sketches have 2**14 buckets: at most about 1% off, and exact for a handful of values
DISTINCT_LG_BUCKETS = 14
# percentile_approx accuracy: rank error at most n / accuracy
QUANTILE_ACCURACY = 10_000


def distinct_count(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Approximate distinct non-NULL ``value`` per ``keys`` group (NULL keys form groups).

    One pass with one sketch per group.  A sketch starts as a short list of values and grows with
    its group, so that many small groups stay cheap and exact.
    """
    sketch = F.hll_sketch_agg(F.col(value), F.lit(DISTINCT_LG_BUCKETS))
    return df.groupBy(*keys).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias(out))


def approx_distinct_cards_per_acquirer(txns: DataFrame) -> DataFrame:
    """Approximate distinct cards with successful transactions per (business_date, acquirer)."""
    ok = txns.where(strip("SuccessOrFailure") == "S").select(
        "business_date", F.col("AcquireBankCode").alias("acquirer"), strip("CardNo").alias("pan"))
    return distinct_count(ok, ["business_date", "acquirer"], "pan", "cards")


def approx_distinct_senders_per_account(credits: DataFrame) -> DataFrame:
    """Approximate distinct paying IBANs per receiving account over all days."""
    rows = credits.select(account_cut(strip("RecAccNo")).alias("party"), "SenderIban").where(
        F.col("party").isNotNull())
    return distinct_count(rows, ["party"], "SenderIban", "senders")


def amount_quantiles_by_rail(t: dict[str, DataFrame]) -> DataFrame:
    """Approximate median, 90th and 99th percentile of positive amounts per rail and day."""
    rails = [
        ("card", t["card_txns"].where(strip("SuccessOrFailure") == "S"), "Amount"),
        ("ach_in", t["ach_credits"], "Amount"),
        ("ach_out", t["ach_debits"], "Amount"),
        ("cheque", t["cheques"], "Amount"),
        ("rtgs", t["rtgs_messages"], "Amount"),
        ("settlement", t["merchant_settlements"], "AmountShaparak"),
    ]
    amounts = reduce(DataFrame.unionByName, [
        df.select(F.lit(rail).alias("rail"), "business_date", F.col(col).alias("amount"))
        for rail, df, col in rails
    ]).where(F.col("amount") > 0)
    q = amounts.groupBy("rail", "business_date").agg(
        F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    return q.select("rail", "business_date", *[
        F.col("q")[i].cast("decimal(20,0)").alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def heavy_hitter_cards(txns: DataFrame, share: float = 0.01) -> DataFrame:
    """Cards carrying at least ``share`` of a day's successful transactions.

    Counts per (day, card) are exact: the grouped count is combined map-side,
    so a hot card costs one row per task, and only one row per (day, card)
    crosses the shuffle.  The day totals are one row per day.
    """
    ok = txns.where(strip("SuccessOrFailure") == "S")
    per_day = ok.groupBy("business_date").agg(F.count(F.lit(1)).alias("n"))
    per_card = ok.where(strip("CardNo").isNotNull()).groupBy("business_date", strip("CardNo").alias("pan")).agg(
        F.count(F.lit(1)).alias("txns"))
    joined = per_card.join(per_day, "business_date")
    return joined.where(F.col("txns") >= F.lit(share) * F.col("n")).select("business_date", "pan", "txns")


def store_party_summaries(ledger: DataFrame, path: str, days: Sequence[str] = ()) -> None:
    """Write one sketch of the parties per business day and rail to ``path``, partitioned by day.

    Only the days in ``ledger`` are replaced, and of ``days`` also those that have no party (any more).
    """
    sketch = F.hll_sketch_agg("party", F.lit(DISTINCT_LG_BUCKETS)).alias("parties")
    write_days(ledger.where("party is not null").groupBy("business_date", "source").agg(sketch), path, days=days)


def parties_by_period(summaries: DataFrame) -> DataFrame:
    """Distinct parties per rail for every period of days: (first_day, last_day, source, parties).

    ``summaries`` are those of :func:`store_party_summaries`.  For each first day the sketches are
    merged day by day, so every period costs one merge, however long it is.
    """
    stored = summaries.where("source is not null").select("business_date", "source", "parties")
    days, rails = stored.select("business_date").distinct(), stored.select("source").distinct()
    first, last = days.withColumnRenamed("business_date", "first_day"), days.withColumnRenamed("business_date", "last_day")
    periods = first.join(last, F.col("first_day") <= F.col("last_day")).crossJoin(rails)
    daily = periods.join(stored.withColumnRenamed("business_date", "last_day"), ["last_day", "source"], "left")
    so_far = Window.partitionBy("first_day", "source").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    merged = daily.select("first_day", "last_day", "source", F.count("parties").over(so_far).alias("days"),
                          F.hll_union_agg("parties").over(so_far).alias("parties"))
    return merged.where("days > 0").select("first_day", "last_day", "source", F.hll_sketch_estimate("parties").alias("parties"))


def approx_distinct_cards_per_acquirer_report(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct cards per acquirer and day."""
    return approx_distinct_cards_per_acquirer(read_table(spark, root, "card_txns"))


def approx_distinct_senders_per_account_report(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct paying IBANs per receiving account."""
    return approx_distinct_senders_per_account(read_table(spark, root, "ach_credits"))


def amount_quantiles_by_rail_report(spark: SparkSession, root: str) -> DataFrame:
    """Approximate amount percentiles per rail and day."""
    names = ("card_txns", "ach_credits", "ach_debits", "cheques", "rtgs_messages", "merchant_settlements")
    return amount_quantiles_by_rail(load_sources(spark, root, tables=names))


def heavy_hitter_cards_report(spark: SparkSession, root: str) -> DataFrame:
    """Cards carrying the most successful transactions each day."""
    return heavy_hitter_cards(read_table(spark, root, "card_txns"))


def parties_by_period_report(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """Approximate number of distinct parties per rail over any period, answered from stored daily summaries."""
    path = run_folder(spark, "party_summaries")
    store_party_summaries(daily_ledger_corrected_report(spark, root, rules=rules), path)
    return parties_by_period(spark.read.schema("source string, parties binary, business_date string").parquet(path))
