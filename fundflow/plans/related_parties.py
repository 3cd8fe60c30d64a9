"""Connected clients: accounts, cards and customer numbers that the registries tie together.

The ledger lists each of them as a party of its own.  Here they act as one holder, which gives the
whole position of a client and tells how long a client's money stays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.functions import strip
from fundflow.operators.aggregate import WIDE_AMOUNT
from fundflow.operators.components import connected_components
from fundflow.plans.flow_jobs import daily_ledger_corrected_report
from fundflow.rules import Rules
from fundflow.session import checkpoint_root
from fundflow.sources.tables import load_sources

# Registry columns that name one client.  The holder of a gift card is not known: its customer number is junk.
IDENTIFIERS = {
    "accounts": ("ACNO", "CUSTNO"),
    "debit_cards": ("CARDNO", "ACNO", "CUSTNO"),
    "voucher_cards": ("CARDNO", "ACNO", "CUSTNO"),
    "gift_cards": ("CARDNO", "ACNO"),
}


def client_groups(registries: dict[str, DataFrame]) -> DataFrame:
    """(party, group_id) for every identifier that a registry row ties to another one.

    ``group_id`` is the least identifier, by code point, of all that are tied directly or through others.
    """
    def links(name: str) -> DataFrame:
        found = F.filter(F.array(*(strip(c) for c in IDENTIFIERS[name])), lambda x: x != "")
        rows = registries[name].select(found.alias("ids")).where(F.size("ids") > 1)
        return rows.select(F.element_at("ids", 1).alias("one"), F.explode(F.slice("ids", 2, F.size("ids"))).alias("other"))

    ties = reduce(DataFrame.union, [links(name) for name in IDENTIFIERS])
    return connected_components(ties).toDF("party", "group_id")


def _per_party(ledger: DataFrame, *keys: str) -> DataFrame:
    """Money in and out per party and ``keys``, NULL where there is none."""
    sums = (F.sum(F.when(F.col("direction") == d, F.col("amount"))).cast(WIDE_AMOUNT).alias(name) for d, name in (("I", "inflow"), ("O", "outflow")))
    return ledger.withColumn("party", strip("party")).where("party != ''").groupBy("party", *keys).agg(*sums)


def _by_group(sums: DataFrame, groups: DataFrame) -> DataFrame:
    return sums.join(groups, "party", "left").withColumn("group_id", F.coalesce("group_id", "party"))


def _total(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(WIDE_AMOUNT)


def related_party_position(ledger: DataFrame, groups: DataFrame) -> DataFrame:
    """Per group of connected clients: (group_id, parties, inflow, outflow, net) over all ledger rows.

    A party in no registry is a group by itself; rows without a party are left out.
    """
    out = _by_group(_per_party(ledger), groups).groupBy("group_id").agg(
        F.count(F.lit(1)).alias("parties"), _total("inflow").alias("inflow"), _total("outflow").alias("outflow"))
    return out.withColumn("net", (F.col("inflow") - F.col("outflow")).cast(WIDE_AMOUNT))


def deposit_retention(ledger: DataFrame, groups: DataFrame) -> DataFrame:
    """Each day's inflow by the day on which it left again: (in_day, out_day, amount, holders).

    What a holder pays out uses up the oldest money first.  Laid end to end, the holder's inflows form
    one line and the outflows that they cover form another.  Both are cut at every day's end, and each
    piece has one day in and one day out, or none while the money is still there.  Outflow beyond all
    inflow so far came from older deposits and is left out.
    """
    days = _by_group(_per_party(ledger, "business_date"), groups).groupBy("group_id", "business_date").agg(
        *(F.greatest(_total(c), F.lit(0)).cast(WIDE_AMOUNT).alias(c) for c in ("inflow", "outflow")))
    so_far = Window.partitionBy("group_id").orderBy("business_date").rowsBetween(Window.unboundedPreceding, 0)
    ends = days.select("group_id", "business_date", F.sum("inflow").over(so_far).cast(WIDE_AMOUNT).alias("came"),
                       F.sum("outflow").over(so_far).cast(WIDE_AMOUNT).alias("asked"))
    # the most that was ever asked for beyond the money there
    beyond = F.greatest(F.lit(0), F.max(F.col("asked") - F.col("came")).over(so_far))
    ends = ends.withColumn("left", (F.col("asked") - beyond).cast(WIDE_AMOUNT))
    cuts = ends.select("group_id", F.inline(F.array(
        F.struct(F.col("came").alias("at"), F.col("business_date").alias("in_day"), F.lit(None).cast("string").alias("out_day")),
        F.struct(F.col("left").alias("at"), F.lit(None).cast("string").alias("in_day"), F.col("business_date").alias("out_day")))))
    cuts = cuts.groupBy("group_id", "at").agg(F.min("in_day").alias("in_day"), F.min("out_day").alias("out_day"))
    line = Window.partitionBy("group_id").orderBy("at")
    onward = line.rowsBetween(0, Window.unboundedFollowing)
    pieces = cuts.select(*(F.first(c, ignorenulls=True).over(onward).alias(c) for c in ("in_day", "out_day")),
                         (F.col("at") - F.lag("at", 1).over(line)).alias("piece"), "at")
    amount = F.coalesce("piece", "at")
    return pieces.where(amount > 0).groupBy("in_day", "out_day").agg(
        F.sum(amount).cast(WIDE_AMOUNT).alias("amount"), F.count(F.lit(1)).alias("holders"))


def _inputs(spark: SparkSession, root: str, rules: Rules | None) -> tuple[DataFrame, DataFrame]:
    checkpoint_root(spark)
    return (daily_ledger_corrected_report(spark, root, rules=rules),
            client_groups(load_sources(spark, root, tables=tuple(IDENTIFIERS))))


def related_party_position_report(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """Money in, out and net per group of connected clients."""
    return related_party_position(*_inputs(spark, root, rules))


def deposit_retention_report(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """How long money stays in the bank: each day's inflow by the day on which it left again."""
    return deposit_retention(*_inputs(spark, root, rules))
