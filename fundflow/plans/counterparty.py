"""The bank's position towards other banks, which each payment rail names in its own way."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions import strip
from fundflow.operators.aggregate import WIDE_AMOUNT
from fundflow.rules import Rules
from fundflow.sources.tables import load_sources

# The code lists that name banks: clearing codes of transfers, and BICs.
CLEARING, BIC = ("PAYA", "BANK_CODE"), ("SATNA", "BIC_CODE")


def one_spelling(name: Column | str) -> Column:
    """Arabic kaf and yeh as their Persian forms."""
    return F.translate(name, "كي", "کی")


def bank_names(codes: DataFrame) -> DataFrame:
    """(list, code, name): one name for each bank code, of several the least by code point."""
    lists = F.when((strip("TableName") == CLEARING[0]) & (strip("FieldName") == CLEARING[1]), "clearing").when(
        (strip("TableName") == BIC[0]) & (strip("FieldName") == BIC[1]), "bic")
    return (codes.select(lists.alias("list"), strip("ValueCode").alias("code"), one_spelling(strip("Description")).alias("name"))
            .where("list is not null").groupBy("list", "code").agg(F.min("name").alias("name")))


def counterparty_bank_position(credits: DataFrame, debits: DataFrame, cheques: DataFrame, messages: DataFrame, codes: DataFrame,
                               rules: Rules = Rules()) -> DataFrame:
    """Money in, out and net per business day and other bank: (business_date, bank, inflow, outflow, net).

    Transfers name banks by clearing code, settlements and outgoing cheques by BIC, incoming cheques by
    name.  All become names, in one spelling; a code that no list holds stands for itself.  Payments are
    summed per code before the lookup, so only a few rows a day reach it.
    """
    def side(rows: DataFrame, kind: str, code: Column, direction: str) -> DataFrame:
        return rows.select("business_date", F.lit(kind).alias("list"), code.alias("code"), F.lit(direction).alias("direction"), "Amount")

    cleared = cheques.where(F.col("ChqFinalStat").contains(rules.cleared_token))
    own = lambda c: strip(c) == rules.own_bic
    payments = reduce(DataFrame.union, [
        side(credits, "clearing", strip("SenderBank"), "in"),
        side(debits, "clearing", strip("ReceiverBank"), "out"),
        side(cleared.where(own("BenefBankCode")), "name", one_spelling(strip("OrderBankName")), "in"),
        side(cleared.where(~own("BenefBankCode")), "bic", strip("BenefBankCode"), "out"),
        side(messages.where(own("BeneficiarySwiftCode")), "bic", strip("OrderOfSwiftCode"), "in"),
        side(messages.where(own("OrderOfSwiftCode")), "bic", strip("BeneficiarySwiftCode"), "out"),
    ])
    sums = payments.groupBy("business_date", "list", "code").agg(
        *(F.sum(F.when(F.col("direction") == d, F.col("Amount"))).alias(d) for d in ("in", "out")))
    inflow, outflow = (F.coalesce(F.sum(d), F.lit(0)).cast(WIDE_AMOUNT) for d in ("in", "out"))
    named = sums.join(bank_names(codes), ["list", "code"], "left").groupBy("business_date", F.coalesce("name", "code").alias("bank")).agg(
        inflow.alias("inflow"), outflow.alias("outflow"))
    return named.withColumn("net", (F.col("inflow") - F.col("outflow")).cast(WIDE_AMOUNT))


def counterparty_bank_position_report(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """The bank's daily position towards every other bank over transfers, cheques and settlements."""
    tables = load_sources(spark, root, tables=("ach_credits", "ach_debits", "cheques", "rtgs_messages", "code_list"))
    return counterparty_bank_position(*tables.values(), rules or Rules.from_conf(spark))
