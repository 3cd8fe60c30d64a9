"""Reports over the card switch log.

The switch log is the largest source and one card can carry a large share of
it.  Per-card time logic (velocity windows, sessions) is therefore computed
per (card, hour bucket) with the rows a bucket needs from its neighbour copied
in, never per card alone; per-card sums are pre-aggregated before joins.
Rows repeating a ``TxnSeq`` are copies and are collapsed where a report counts
transactions once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.functions import pad_code, prefix, strip
from fundflow.operators.aggregate import WIDE_AMOUNT
from fundflow.operators.lookups import card_registry
from fundflow.operators.output import write_days, written_days
from fundflow.operators.skew import salted_left_join
from fundflow.rules import Rules
from fundflow.session import run_folder
from fundflow.sources.schemas import CARD_TABLE_NAMES
from fundflow.sources.tables import delivered_days, load_sources, read_table

MICROS_PER_MINUTE = 60_000_000
HOUR = 60 * MICROS_PER_MINUTE


def _ok() -> Column:
    return strip("SuccessOrFailure") == "S"


def successful_once(txns: DataFrame) -> DataFrame:
    """Successful rows with a card number, one row per TxnSeq: (TxnSeq, pan, TxnTime, Amount, ...)."""
    return (txns.where(_ok() & strip("CardNo").isNotNull())
            .withColumn("pan", strip("CardNo"))
            .dropDuplicates(["TxnSeq"]))


# ------------------------------------------------------------------ velocity


def card_velocity(txns: DataFrame, min_txns: int = 5, window_minutes: int = 10, bucket_minutes: int = 60) -> DataFrame:
    """Cards with at least ``min_txns`` successful transactions in ``[t, t + window)`` for a
    transaction time ``t`` of the card: one row per (pan, window_start = t).

    The frame is evaluated per (pan, time bucket), so a busy card is split over its buckets instead
    of landing in one task.  A window starting in bucket ``b`` can only reach into the first minutes
    of bucket ``b + 1``, so those rows are copied into bucket ``b`` as look-ahead rows that never
    start a window there.  Buckets must be no narrower than the window.
    """
    if bucket_minutes < window_minutes:
        raise ValueError("a bucket must be at least as long as the window")
    width, bucket = window_minutes * MICROS_PER_MINUTE, bucket_minutes * MICROS_PER_MINUTE
    own = F.floor(F.col("us") / bucket)
    into = F.when(F.pmod("us", F.lit(bucket)) < width, F.array(own, own - 1)).otherwise(F.array(own))
    rows = (successful_once(txns).select("pan", "TxnTime", F.unix_micros("TxnTime").alias("us"))
            .select("*", F.posexplode(into).alias("ahead", "bucket")))
    w = Window.partitionBy("pan", "bucket").orderBy("us").rangeBetween(0, width - 1)
    hits = rows.withColumn("txns", F.count(F.lit(1)).over(w)).where((F.col("ahead") == 0) & (F.col("txns") >= min_txns))
    return hits.select("pan", F.col("TxnTime").alias("window_start"), "txns").distinct()


# ------------------------------------------------------------------ sessions


def card_txn_sessions(txns: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each card's transactions (all statuses, one row per TxnSeq) into sessions separated by
    more than ``gap_minutes`` of inactivity; one row per session.

    Rows are first summed per (card, slot), with slots as long as the gap.  No pause within a slot
    can exceed the gap, so a session starts only at a slot whose first time lies more than the gap
    after the last time of the card's previous slot.  A busy card shrinks to its slots before its
    history is put in order, and rows of equal time never decide anything.
    """
    gap = gap_minutes * MICROS_PER_MINUTE
    slots = (txns.where(strip("CardNo").isNotNull()).dropDuplicates(["TxnSeq"])
             .groupBy(strip("CardNo").alias("pan"), F.floor(F.unix_micros("TxnTime") / gap).alias("slot"))
             .agg(F.min("TxnTime").alias("first"), F.max("TxnTime").alias("last"), F.count(F.lit(1)).alias("txns"),
                  F.sum("Amount").alias("amount")))
    by_card = Window.partitionBy("pan").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_card))
    starts = slots.withColumn("starts", F.coalesce((pause > gap).cast("int"), F.lit(1)))
    return (starts.withColumn("session", F.sum("starts").over(by_card)).groupBy("pan", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("txns").alias("txns"),
                 F.sum("amount").cast(WIDE_AMOUNT).alias("amount"))
            .drop("session"))


# ------------------------------------------------------------------ reversals


def reversal_matching(txns: DataFrame, lookback_hours: int = 24) -> DataFrame:
    """For each successful negative transaction, the purchase it reverses: same card and terminal,
    the opposite amount, at most ``lookback_hours`` earlier (latest first, then greatest TxnSeq).

    The latest purchase before each reversal is a running maximum per card, terminal and amount, so
    no pairs are formed however often a price repeats.  Time is cut into slots as long as the
    lookback, and purchases also count in the slot after their own: a reversal finds every purchase
    in its reach there, and a busy card is split over its slots.
    """
    span = lookback_hours * HOUR
    slot = F.floor(F.col("us") / span)
    purchase = F.col("Amount") > 0
    rows = (successful_once(txns).where("Amount != 0")
            .select("TxnSeq", "business_date", "pan", "TerminalId", "Amount", F.unix_micros("TxnTime").alias("us"))
            .select("*", F.posexplode(F.when(purchase, F.array(slot, slot + 1)).otherwise(F.array(slot))).alias("later", "slot")))
    before = (Window.partitionBy("pan", "TerminalId", F.abs("Amount"), "slot").orderBy("us")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    latest = rows.withColumn("latest", F.max(F.when(purchase, F.struct("us", "TxnSeq"))).over(before))
    # a missing terminal is not known to be the same one
    near = F.col("TerminalId").isNotNull() & (F.col("latest.us") >= F.col("us") - span)
    return latest.where("Amount < 0").select(
        F.col("TxnSeq").alias("reversal_seq"), "business_date", F.when(near, F.col("latest.TxnSeq")).alias("original_seq"))


# ------------------------------------------------------------------ daily terminal / acquirer views


def terminal_daily_activity(txns: DataFrame) -> DataFrame:
    """Per (business_date, terminal): transactions, successes, distinct cards, successful amount.

    Rows without a card number are left out, as in every per-card report."""
    ok = _ok()
    with_card = txns.where(strip("CardNo").isNotNull())
    return with_card.groupBy("business_date", F.col("TerminalId").alias("terminal")).agg(
        F.count(F.lit(1)).alias("txns"),
        F.count_if(ok).alias("successes"),
        F.countDistinct(strip("CardNo")).alias("cards"),
        F.sum(F.when(ok, F.col("Amount"))).cast(WIDE_AMOUNT).alias("amount"),
    )


def foreign_card_share(txns: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Share of successful purchase value made with other banks' cards, per acquirer and day."""
    rows = txns.where(strip("CardNo").isNotNull())
    purchase = _ok() & (prefix(strip("ProcessCode"), 2) == "00")
    foreign = ~strip("CardNo").startswith(rules.own_bin)
    out = rows.groupBy("business_date", F.col("AcquireBankCode").alias("acquirer")).agg(
        F.coalesce(F.sum(F.when(purchase, F.col("Amount"))), F.lit(0)).cast(WIDE_AMOUNT).alias("total"),
        F.coalesce(F.sum(F.when(purchase & foreign, F.col("Amount"))), F.lit(0)).cast(WIDE_AMOUNT)
        .alias("foreign"),
    )
    share = F.when(F.col("total") != 0, F.col("foreign").cast("double") / F.col("total").cast("double"))
    return out.withColumn("share", share)


def failure_rate_by_terminal_type(txns: DataFrame) -> DataFrame:
    """Failure rate per (business_date, trimmed terminal type); a NULL status counts as a failure."""
    failed = ~F.coalesce(_ok(), F.lit(False))
    out = txns.groupBy("business_date", strip("TerminalTypeCode").alias("term")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(failed).alias("failures"))
    return out.withColumn("rate", F.col("failures").cast("double") / F.col("rows").cast("double"))


def card_kind_mix(txns: DataFrame, registry: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Successful volume per day by card kind: debit, voucher, gift (first registry that lists the
    card, in that order), unknown own-BIN card, or foreign card."""
    per_card = successful_once(txns).groupBy("business_date", "pan").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Amount").alias("amt"))
    rank = F.when(F.col("card_table") == "debit", 1).when(F.col("card_table") == "voucher", 2).otherwise(3)
    kinds = registry.groupBy("cardno").agg(F.min(rank).alias("k"))
    joined = per_card.join(kinds, per_card["pan"] == kinds["cardno"], "left")
    kind = (F.when(F.col("k") == 1, "debit").when(F.col("k") == 2, "voucher").when(F.col("k") == 3, "gift")
            .when(F.col("pan").startswith(rules.own_bin), "unknown").otherwise("foreign"))
    return joined.groupBy("business_date", kind.alias("kind")).agg(
        F.sum("n").alias("txns"), F.sum("amt").cast(WIDE_AMOUNT).alias("amount"))


def card_txn_enriched(txns: DataFrame, registry: DataFrame) -> DataFrame:
    """Every transaction with its card's registry rows (one row per match, NULLs when none).

    This is a row-level join on the card number, so the busiest cards are salted
    across tasks (see ``salted_left_join``).
    """
    rows = txns.select("TxnSeq", "business_date", strip("CardNo").alias("pan"))
    reg = registry.withColumnRenamed("branch", "card_branch")
    joined = salted_left_join(rows, reg, "pan", "cardno", "TxnSeq")
    return joined.select("TxnSeq", "business_date", "pan", "card_table", "acno", "custno", "card_branch")


def card_txn_conform(txns: DataFrame) -> DataFrame:
    """A cleaned, typed copy of the switch log with standard codes for every card report to read."""
    dest = prefix(strip("DestPan"), 6)
    return txns.select(
        "TxnSeq", "business_date", F.col("TxnTime").alias("txn_time"),
        strip("CardNo").alias("pan"), prefix(strip("CardNo"), 6).alias("bin"),
        F.when(dest != "", dest).alias("dest_bin"),
        prefix(strip("ProcessCode"), 2).alias("proc"), strip("TerminalTypeCode").alias("term"),
        strip("LocalOrShetab").alias("net"), _ok().alias("ok"), pad_code(strip("Branch")).alias("branch"),
        F.col("AcquireBankCode").alias("acquirer"), F.col("Amount").alias("amount"),
    )


def write_card_txn_conform(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the conformed switch log as Parquet partitioned by business_date (days written replace
    their partitions only); returns it as written."""
    rows = card_txn_conform(read_table(spark, root, "card_txns"))
    write_days(rows, out)
    return spark.read.schema(rows.schema).parquet(out).select(rows.columns)


def unknown_card_txns(txns: DataFrame, registry: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Successful transactions on own-BIN cards missing from every registry, per day and card."""
    rows = txns.where(_ok() & strip("CardNo").startswith(rules.own_bin)).withColumn("pan", strip("CardNo"))
    per_card = rows.groupBy("business_date", "pan").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("Amount").cast("decimal(30,0)").alias("amount"))
    known = registry.select(F.col("cardno").alias("pan")).distinct()
    return per_card.join(known, "pan", "left_anti").select("business_date", "pan", "txns", "amount")


# ------------------------------------------------------------------ validation


def _quarantine_reason() -> Column:
    def digits(c: Column, n: int) -> Column:
        return c.rlike(f"^[0-9]{{{n}}}\\z")

    card, proc = strip("CardNo"), strip("ProcessCode")
    return (F.when(card.isNull() | ~digits(card, 16), "card")
            .when(F.col("Amount").isNull(), "amount")
            .when(proc.isNull() | ~digits(proc, 6), "process")
            .when(~F.coalesce(strip("SuccessOrFailure").isin("S", "F", "R"), F.lit(False)), "status")
            .when(~F.coalesce(strip("LocalOrShetab").isin("Lo", "si", "sa"), F.lit(False)), "network"))


def txn_quarantine(txns: DataFrame) -> DataFrame:
    """Rows failing validation with the first failed rule (card, amount, process, status, network)."""
    return txns.select("TxnSeq", "business_date", _quarantine_reason().alias("reason")).where(
        F.col("reason").isNotNull())


def split_quarantine(spark: SparkSession, root: str, clean_out: str, quarantine_out: str,
                     days: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Write passing switch-log rows to ``clean_out`` and failing rows with their reason to
    ``quarantine_out``, both Parquet partitioned by business_date.

    A rerun replaces the ``days`` written (default: all days of the log) in both tables, also where
    it finds no such rows any more.  Returns all rows of the two tables as written.
    """
    txns = read_table(spark, root, "card_txns", days)
    days = days or [r["business_date"] for r in delivered_days(spark, root, "card_txns").collect()]
    tagged = txns.withColumn("reason", _quarantine_reason())
    for rows, out in ((tagged.where(F.col("reason").isNull()).drop("reason"), clean_out),
                      (tagged.where(F.col("reason").isNotNull()), quarantine_out)):
        write_days(rows, out, days=sorted(written_days(spark, out) & set(days)))
    clean, failed = spark.read.schema(txns.schema).parquet(clean_out), spark.read.schema(tagged.schema).parquet(quarantine_out)
    return clean.where(F.col("CardNo").isNotNull()), failed.where(F.col("reason").isNotNull())


# ------------------------------------------------------------------ entry points


def _txns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "card_txns")


def _registry(spark: SparkSession, root: str) -> DataFrame:
    return card_registry(*load_sources(spark, root, tables=CARD_TABLE_NAMES).values())


def card_velocity_report(spark: SparkSession, root: str) -> DataFrame:
    """Cards making five or more successful transactions within ten minutes."""
    return card_velocity(_txns(spark, root))


def card_txn_sessions_report(spark: SparkSession, root: str) -> DataFrame:
    """Card transactions grouped into sessions split by thirty idle minutes."""
    return card_txn_sessions(_txns(spark, root))


def reversal_matching_report(spark: SparkSession, root: str) -> DataFrame:
    """Each successful negative card transaction matched to the purchase it reverses."""
    return reversal_matching(_txns(spark, root))


def terminal_daily_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per terminal and day: transactions, successes, distinct cards and successful amount."""
    return terminal_daily_activity(_txns(spark, root))


def foreign_card_share_report(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """Share of successful purchase value made with other banks' cards, per acquirer and day."""
    return foreign_card_share(_txns(spark, root), rules or Rules.from_conf(spark))


def failure_rate_by_terminal_type_report(spark: SparkSession, root: str) -> DataFrame:
    """Failure rate of card transactions per terminal type and day."""
    return failure_rate_by_terminal_type(_txns(spark, root))


def card_kind_mix_report(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """Successful card volume per day by card kind."""
    return card_kind_mix(_txns(spark, root), _registry(spark, root), rules or Rules.from_conf(spark))


def card_txn_enriched_report(spark: SparkSession, root: str) -> DataFrame:
    """Card transactions with the card's account, customer, branch and registry."""
    return card_txn_enriched(_txns(spark, root), _registry(spark, root))


def card_txn_conform_report(spark: SparkSession, root: str) -> DataFrame:
    """A cleaned, typed copy of the switch log, written by day into a fresh folder under the session's
    checkpoint directory."""
    return write_card_txn_conform(spark, root, run_folder(spark, "card_txn_conform"))


def unknown_card_txns_report(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """Successful transactions on own-BIN cards that no registry knows, per day and card."""
    return unknown_card_txns(_txns(spark, root), _registry(spark, root), rules or Rules.from_conf(spark))


def txn_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Switch-log rows that cannot be reported, with the first failed rule.

    Passing and failing rows are written to a table each, in a fresh folder under the session's
    checkpoint directory.
    """
    folder = run_folder(spark, "txn_quarantine")
    _, failed = split_quarantine(spark, root, f"{folder}/clean", f"{folder}/quarantine")
    return failed.select("TxnSeq", "business_date", "reason")
