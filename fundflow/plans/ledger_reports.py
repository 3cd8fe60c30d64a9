"""Reports over the corrected ledger: positions, branch summaries, rollups and alerts.

Each function takes ledger rows (the flow schema) and returns a DataFrame; the
``*_report(spark, root)`` entry points build the corrected ledger from the
sources first.  Amount outputs are ``decimal(38,0)``.

Aggregations reduce the ledger per key before any join or window, so a party
or branch with many rows is combined on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.functions import day_to_date, date_to_day, strip
from fundflow.operators.aggregate import WIDE_AMOUNT
from fundflow.operators.topk import top_k_per_group
from fundflow.plans.flow_jobs import daily_ledger_corrected_report
from fundflow.rules import Rules
from fundflow.session import checkpoint_root
from fundflow.sources.tables import read_table

RAILS = ("paya", "chakavak_non", "chakavak_rz", "satna", "Shaparak", "Shetab")


def _in(direction: str) -> Column:
    return F.when(F.col("direction") == direction, F.col("amount"))


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(WIDE_AMOUNT)


def net_position_by_party(rows: DataFrame) -> DataFrame:
    """Per (business_date, party): inflow, outflow (0 when none), net and number of rails."""
    out = rows.where(F.col("party").isNotNull()).groupBy("business_date", "party").agg(
        _sum0(_in("I")).alias("inflow"),
        _sum0(_in("O")).alias("outflow"),
        F.countDistinct("source").alias("rails"),
    )
    return out.select("business_date", "party", "inflow", "outflow",
                      (F.col("inflow") - F.col("outflow")).cast(WIDE_AMOUNT).alias("net"), "rails")


def branch_daily_summary(rows: DataFrame) -> DataFrame:
    """Per (business_date, branch) with a branch: inflow, outflow (0 when none), distinct flows."""
    return rows.where(F.col("branch").isNotNull()).groupBy("business_date", "branch").agg(
        _sum0(_in("I")).alias("inflow"),
        _sum0(_in("O")).alias("outflow"),
        F.countDistinct("flow").alias("flows"),
    )


def branch_day_over_day(summary: DataFrame) -> DataFrame:
    """Each branch-day's inflow against the same branch's inflow on the previous calendar day."""
    cur = summary.select("business_date", "branch", "inflow")
    prev = summary.select(
        date_to_day(F.date_add(day_to_date("business_date"), 1)).alias("business_date"),
        "branch",
        F.col("inflow").alias("prev_inflow"),
    )
    out = cur.join(prev, ["business_date", "branch"], "left")
    return out.select("business_date", "branch", "inflow", "prev_inflow",
                      (F.col("inflow") - F.col("prev_inflow")).cast(WIDE_AMOUNT).alias("change"))


def rail_direction_rollup(rows: DataFrame) -> DataFrame:
    """Totals rolled up over (business_date, source, direction) with a ``level`` per subtotal:
    0 all three, 1 direction rolled up, 2 source and direction, 3 grand total."""
    out = rows.rollup("business_date", "source", "direction").agg(
        F.sum("amount").cast(WIDE_AMOUNT).alias("amount"),
        F.count(F.lit(1)).alias("rows"),
        (F.grouping("business_date") + F.grouping("source") + F.grouping("direction")).alias("level"),
    )
    return out.select("business_date", "source", "direction", F.col("level").cast("int"), "amount", "rows")


def rail_pivot(rows: DataFrame, rails: Sequence[str] = RAILS) -> DataFrame:
    """One row per (business_date, direction) with one total column per rail (NULL when none)."""
    piv = rows.groupBy("business_date", "direction").pivot("source", list(rails)).agg(F.sum("amount"))
    return piv.select("business_date", "direction", *[F.col(r).cast(WIDE_AMOUNT).alias(r) for r in rails])


def top_parties_by_inflow(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` parties with the largest inflow per business day (ties by party, code-point order)."""
    inflow = rows.where((F.col("direction") == "I") & F.col("party").isNotNull()).groupBy(
        "business_date", "party").agg(F.sum("amount").cast(WIDE_AMOUNT).alias("inflow"))
    inflow = inflow.where(F.col("inflow").isNotNull())
    top = top_k_per_group(inflow, ["business_date"], [F.col("inflow").desc(), F.col("party").asc()], k, "party")
    return top.select("business_date", F.col("rank").cast("int"), "party", "inflow")


def customer_flow_rollup(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Money in and out per customer through the accounts they own (joint owners each get the full
    amount); ``accounts`` = distinct attributed parties."""
    per_party = rows.where(F.col("party").isNotNull()).groupBy("party").agg(
        F.sum(F.when(F.col("direction") == "I", F.col("amount"))).alias("pin"),
        F.sum(F.when(F.col("direction") == "O", F.col("amount"))).alias("pout"),
    )
    owners = accounts.select(strip("ACNO").alias("acno"), strip("CUSTNO").alias("custno")).where(
        F.col("custno").isNotNull()).distinct()
    joined = per_party.join(owners, per_party["party"] == owners["acno"], "inner")
    return joined.groupBy("custno").agg(
        _sum0(F.col("pin")).alias("inflow"),
        _sum0(F.col("pout")).alias("outflow"),
        F.countDistinct("party").alias("accounts"),
    )


def running_net_by_account(rows: DataFrame) -> DataFrame:
    """Per party and active day: that day's net (NULL amounts as 0) and the cumulative net to date."""
    amount = F.coalesce(F.col("amount"), F.lit(0))
    signed = F.when(F.col("direction") == "I", amount).when(F.col("direction") == "O", -amount).otherwise(0)
    daily = rows.where(F.col("party").isNotNull()).groupBy("party", "business_date").agg(
        F.sum(signed).cast(WIDE_AMOUNT).alias("day_net"))
    w = Window.partitionBy("party").orderBy("business_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cum_net", F.sum("day_net").over(w).cast(WIDE_AMOUNT))


def inflow_spike_alerts(rows: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Party-days whose inflow z-score against the party's daily inflows is at least ``threshold``.

    Each party's series covers every business day of the data, with 0 on days
    without inflow.  Mean and population standard deviation come from per-party
    sums over its active days plus the count of days (one scalar), so no
    party-by-day grid is built.  The sums are kept, so ``rows`` are computed once; only parties whose zero days would themselves
    alert get those days generated.
    """
    checkpoint_root(rows.sparkSession)
    inflow = F.when(F.col("direction") == "I", F.col("amount"))
    sums = rows.groupBy("party", "business_date").agg(
        F.coalesce(F.sum(inflow), F.lit(0)).cast(WIDE_AMOUNT).alias("inflow"),
        F.count_if(F.col("direction") == "I").alias("n")).checkpoint()
    days = sorted(r[0] for r in sums.select("business_date").distinct().collect())
    n_days = len(days)
    if n_days == 0:
        return rows.sparkSession.createDataFrame(
            [], "party string, business_date string, inflow decimal(38,0), mean double, std double, z double")
    daily = sums.where((F.col("n") > 0) & F.col("party").isNotNull()).drop("n")
    # Mean and population variance of the full series (active days plus zero
    # days), combined from the numerically stable moments of the active days.
    x = F.col("inflow").cast("double")
    stats = daily.groupBy("party").agg(
        F.count(F.lit(1)).alias("na"), F.avg(x).alias("ma"), F.var_pop(x).alias("va"))
    na, ma, va = F.col("na"), F.col("ma"), F.col("va")
    m2 = va * na + na * (F.lit(n_days) - na) / n_days * ma * ma
    stats = stats.select("party", (ma * na / n_days).alias("mean"),
                         F.sqrt(F.greatest(m2 / n_days, F.lit(0.0))).alias("std"))
    active = daily.join(stats, "party")
    # zero days: only for parties whose zero value itself reaches the threshold
    zero_alert = stats.where((F.col("std") > 0) & ((-F.col("mean")) / F.col("std") >= threshold))
    zero_days = zero_alert.select("party", "mean", "std", F.explode(F.array(*[F.lit(d) for d in days]))
                                  .alias("business_date"))
    zero_days = zero_days.join(daily.select("party", "business_date"), ["party", "business_date"], "left_anti")
    zero_days = zero_days.withColumn("inflow", F.lit(0).cast(WIDE_AMOUNT))
    cols = ["party", "business_date", "inflow", "mean", "std"]
    allrows = active.select(*cols).unionByName(zero_days.select(*cols))
    z = (F.col("inflow").cast("double") - F.col("mean")) / F.col("std")
    return allrows.where(F.col("std") > 0).withColumn("z", z).where(F.col("z") >= threshold)


def cross_rail_active_parties(rows: DataFrame, min_sources: int = 3) -> DataFrame:
    """Parties active on at least ``min_sources`` rails over the whole period, with their totals."""
    out = rows.where(F.col("party").isNotNull()).groupBy("party").agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        _sum0(_in("I")).alias("inflow"),
        _sum0(_in("O")).alias("outflow"),
    )
    return out.where(F.size("sources") >= min_sources)


def party_activity_span(rows: DataFrame) -> DataFrame:
    """First and last active day and number of active days per party."""
    return rows.where(F.col("party").isNotNull()).groupBy("party").agg(
        F.min("business_date").alias("first_day"),
        F.max("business_date").alias("last_day"),
        F.countDistinct("business_date").alias("active_days"),
    )


# ------------------------------------------------------------------ entry points


def _ledger(spark: SparkSession, root: str, rules: Rules | None) -> DataFrame:
    return daily_ledger_corrected_report(spark, root, rules=rules)


def net_position_by_party_report(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """Each party's daily inflow, outflow and net across all rails."""
    return net_position_by_party(_ledger(spark, root, rules))


def branch_daily_summary_report(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """Inflow and outflow per branch and day across the rails that report a branch."""
    return branch_daily_summary(_ledger(spark, root, rules))


def branch_day_over_day_report(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """Change of each branch's inflow against the previous calendar day."""
    return branch_day_over_day(branch_daily_summary(_ledger(spark, root, rules)))


def rail_direction_rollup_report(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """Totals by day, rail and direction with subtotals and a grand total."""
    return rail_direction_rollup(_ledger(spark, root, rules))


def rail_pivot_report(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """One row per day and direction with a column per rail."""
    return rail_pivot(_ledger(spark, root, rules))


def top_parties_by_inflow_report(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """The ten parties receiving the most money each day."""
    return top_parties_by_inflow(_ledger(spark, root, rules))


def customer_flow_rollup_report(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """Money in and out per customer through the accounts they own."""
    return customer_flow_rollup(_ledger(spark, root, rules), read_table(spark, root, "accounts"))


def running_net_by_account_report(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """Each party's cumulative net position day by day."""
    return running_net_by_account(_ledger(spark, root, rules))


def inflow_spike_alerts_report(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """Party-days whose inflow is far above the party's usual daily inflow."""
    return inflow_spike_alerts(_ledger(spark, root, rules))


def cross_rail_active_parties_report(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """Parties active on three or more rails over the whole period."""
    return cross_rail_active_parties(_ledger(spark, root, rules))


def party_activity_span_report(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """First and last active day and active days per party."""
    return party_activity_span(_ledger(spark, root, rules))
