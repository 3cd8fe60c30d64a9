"""Data-quality and reconciliation reports over the raw sources.

Delivery problems (repeats, late rows, invalid codes), registry conflicts that
would multiply joined amounts, and reconciliations between cheques, postings
and settlement messages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions import account_cut, day_to_date, first_token, strip, strip_left
from fundflow.operators.aggregate import WIDE_AMOUNT
from fundflow.operators.lookups import bank_directory, card_registry
from fundflow.rules import Rules
from fundflow.sources.schemas import CARD_TABLE_NAMES, DATED_TABLES
from fundflow.sources.tables import load_sources, read_table


# Columns that identify a delivered row: rows that agree on them are copies of
# one another (cheques are never delivered twice within a day).
DELIVERY_KEYS = {
    "card_txns": ("TxnSeq",),
    "ach_credits": ("TrackID",),
    "ach_debits": ("PayId",),
    "cheques": ("OrderTrackNo",),
    "cheque_postings": ("PostSeq",),
    "rtgs_messages": ("MsgRef",),
    "merchant_settlements": ("SettleRef",),
}


def duplicate_delivery_report(tables: dict[str, DataFrame],
                              keys: dict[str, tuple[str, ...]] | None = DELIVERY_KEYS) -> DataFrame:
    """Per dated table and business day: rows, distinct rows (NULL equals NULL) and repeats.

    With ``keys`` (the default), distinct rows are counted on each table's
    delivery key, since rows sharing it are copies: only (day, key) pairs are
    shuffled, after a map-side combine, instead of whole rows with their long
    free-text columns.  ``keys=None`` compares every column instead, for data
    whose delivery keys cannot be trusted.
    """
    parts = []
    for name in DATED_TABLES:
        df = tables[name]
        cols = ["business_date", *keys[name]] if keys else df.columns
        groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        per_day = groups.groupBy("business_date").agg(
            F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        parts.append(per_day.select(F.lit(name).alias("table_name"), "business_date", "row_count",
                                    "distinct_rows", (F.col("row_count") - F.col("distinct_rows")).alias("repeated")))
    return reduce(DataFrame.unionByName, parts)


def late_arrival_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per (table, delivery day, lag in days between delivery day and event day)."""
    events = {
        # the UTC calendar day, whatever the session time zone
        "card_txns": F.date_from_unix_date(F.floor(F.unix_micros("TxnTime") / 86_400_000_000).cast("int")),
        "ach_credits": day_to_date(F.left(strip_left("TrackID"), F.lit(6))),
        "ach_debits": day_to_date(strip("TraceId")),
        "cheques": day_to_date(F.col("Hisdate")),
    }
    parts = []
    for name, event in events.items():
        lag = F.datediff(day_to_date("business_date"), event).cast("int")
        parts.append(tables[name].groupBy("business_date", lag.alias("lag_days")).agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "business_date",
                                                     "lag_days", "rows"))
    return reduce(DataFrame.unionByName, parts)


def card_registry_conflicts(registry: DataFrame) -> DataFrame:
    """Card numbers listed more than once across the registries: listings, registries, branches."""
    return registry.groupBy("cardno").agg(
        F.count(F.lit(1)).alias("listings"),
        F.array_sort(F.collect_set("card_table")).alias("tables"),
        F.countDistinct("branch").alias("branches"),
    ).where(F.col("listings") > 1)


def joint_account_fanout(accounts: DataFrame) -> DataFrame:
    """Accounts with more than one owner row: owner rows and distinct (trimmed) owners."""
    return accounts.groupBy(strip("ACNO").alias("acno")).agg(
        F.count(F.lit(1)).alias("owner_rows"), F.countDistinct(strip("CUSTNO")).alias("owners")
    ).where(F.col("owner_rows") > 1)


def institutional_payee_screen(cheques: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Cheques whose payee names a bank, the treasury or an exchange, with the first matching token."""
    token = first_token("BenefName", rules.institution_tokens)
    return cheques.select("business_date", strip("OrderTrackNo").alias("track"),
                          F.col("BenefName").alias("benef_name"), token.alias("token")).where(
        F.col("token").isNotNull())


def rtgs_unknown_bic(messages: DataFrame, codes: DataFrame) -> DataFrame:
    """Settlement messages naming a BIC missing from the bank directory, per day, side and BIC."""
    sides = messages.select(
        "business_date", "Amount",
        F.explode(F.array(
            F.struct(F.lit("order").alias("side"), strip("OrderOfSwiftCode").alias("bic")),
            F.struct(F.lit("beneficiary").alias("side"), strip("BeneficiarySwiftCode").alias("bic")),
        )).alias("s"),
    ).select("business_date", "Amount", "s.side", "s.bic").where(F.col("bic").isNotNull())
    known = bank_directory(codes).select("bic").distinct()
    unknown = sides.join(known, "bic", "left_anti")
    return unknown.groupBy("business_date", "side", "bic").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("Amount").cast("decimal(30,0)").alias("amount"))


def rtgs_interbank_matrix(messages: DataFrame) -> DataFrame:
    """Settlement count and value per day between each (sending BIC, receiving BIC) pair."""
    return messages.groupBy("business_date", strip("OrderOfSwiftCode").alias("order_bic"),
                            strip("BeneficiarySwiftCode").alias("benef_bic")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("Amount").cast(WIDE_AMOUNT).alias("amount"))


def cheque_posting_match(cheques: DataFrame, postings: DataFrame) -> DataFrame:
    """Reconcile each day's cheques with their postings per trimmed tracking number.

    Both sides are aggregated per (day, track) first, then full-outer joined on
    that unique key, so repeated deliveries cannot multiply each other.
    """
    c = cheques.groupBy("business_date", strip("OrderTrackNo").alias("track")).agg(
        F.count(F.lit(1)).alias("cheque_rows"), F.sum("Amount").cast("decimal(30,0)").alias("cheque_amount"))
    p = postings.groupBy("business_date", strip("OptionInfo1").alias("track")).agg(
        F.count(F.lit(1)).alias("posting_rows"), F.sum("TranAtmX").cast("decimal(30,0)").alias("posted_amount"))
    j = c.join(p, ["business_date", "track"], "full")
    status = (F.when(F.col("cheque_rows").isNull(), "orphan")
              .when(F.col("posting_rows").isNull(), "unposted")
              .when(F.col("posted_amount") == F.col("cheque_amount"), "matched")
              .otherwise("mismatch"))
    return j.select("business_date", "track", F.coalesce("cheque_rows", F.lit(0)).alias("cheque_rows"),
                    "cheque_amount", F.coalesce("posting_rows", F.lit(0)).alias("posting_rows"),
                    "posted_amount", status.alias("status"))


def cheque_posting_dedupe(postings: DataFrame) -> DataFrame:
    """One row per distinct posting row, all columns as stored."""
    return postings.distinct()


def cheque_return_rate(cheques: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Share of incoming cheques (with a status) returned, per drawer bank, over all days."""
    rows = cheques.where((F.col("BenefBankCode") == rules.own_bic) & F.col("ChqFinalStat").isNotNull())
    out = rows.groupBy(F.col("OrderBankName").alias("bank")).agg(
        F.count(F.lit(1)).alias("presented"),
        F.count_if(F.col("ChqFinalStat").contains(rules.returned_token)).alias("returned"))
    return out.withColumn("return_rate", F.col("returned").cast("double") / F.col("presented").cast("double"))


def merchant_settlement_by_psp(settlements: DataFrame) -> DataFrame:
    """Daily settlement volume per payment provider, distinct merchant accounts and adjustments."""
    return settlements.groupBy("business_date", F.col("PspCode").alias("psp")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(account_cut(strip("IBAN"))).alias("merchants"),
        F.sum("AmountShaparak").cast(WIDE_AMOUNT).alias("amount"),
        F.count_if(F.col("AmountShaparak") < 0).alias("adjustments"),
    )


# ------------------------------------------------------------------ entry points


def duplicate_delivery_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered more than once, per dated source table and business day."""
    return duplicate_delivery_report(load_sources(spark, root, tables=DATED_TABLES))


def late_arrival_report_job(spark: SparkSession, root: str) -> DataFrame:
    """How many days late rows arrive, per source, delivery day and lag."""
    return late_arrival_report(load_sources(spark, root, tables=("card_txns", "ach_credits", "ach_debits",
                                                                  "cheques")))


def card_registry_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Card numbers listed more than once across the registries."""
    return card_registry_conflicts(
        card_registry(*load_sources(spark, root, tables=CARD_TABLE_NAMES).values()))


def joint_account_fanout_job(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with more than one owner row."""
    return joint_account_fanout(read_table(spark, root, "accounts"))


def institutional_payee_screen_job(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """Cheques whose payee name names a bank, the treasury or an exchange."""
    return institutional_payee_screen(read_table(spark, root, "cheques"), rules or Rules.from_conf(spark))


def rtgs_unknown_bic_job(spark: SparkSession, root: str) -> DataFrame:
    """Settlement messages naming a BIC missing from the bank directory."""
    return rtgs_unknown_bic(read_table(spark, root, "rtgs_messages"), read_table(spark, root, "code_list"))


def rtgs_interbank_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    """Settlement value between each pair of sending and receiving banks per day."""
    return rtgs_interbank_matrix(read_table(spark, root, "rtgs_messages"))


def cheque_posting_match_job(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile each day's cheques with their account postings."""
    return cheque_posting_match(read_table(spark, root, "cheques"), read_table(spark, root, "cheque_postings"))


def cheque_posting_dedupe_job(spark: SparkSession, root: str) -> DataFrame:
    """Cheque postings with repeated deliveries removed."""
    return cheque_posting_dedupe(read_table(spark, root, "cheque_postings"))


def cheque_return_rate_job(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """Share of incoming cheques returned, per drawer bank."""
    return cheque_return_rate(read_table(spark, root, "cheques"), rules or Rules.from_conf(spark))


def merchant_settlement_by_psp_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily settlement volume per payment provider."""
    return merchant_settlement_by_psp(read_table(spark, root, "merchant_settlements"))
