"""Entry points of the flow reports: ``(spark, root) -> DataFrame``.

Each job reads the sources it needs from ``root`` with their declared schemas
(optionally only some business days), applies the bank's :class:`Rules`
(``Rules.from_conf`` picks up ``spark.fundflow.*`` overrides) and returns the
report over every day read.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.operators.lookups import card_registry
from fundflow.operators.output import write_days
from fundflow.plans import flows as fl
from fundflow.plans import ledger as lg
from fundflow.rules import Rules
from fundflow.sources.schemas import CARD_TABLE_NAMES
from fundflow.sources.tables import latest_complete_day, load_sources, read_table

Days = str | Iterable[str] | None


def _rules(spark: SparkSession, rules: Rules | None) -> Rules:
    return rules or Rules.from_conf(spark)


def _registry(spark: SparkSession, root: str, days: Days) -> DataFrame:
    return card_registry(*load_sources(spark, root, days, CARD_TABLE_NAMES, daily_copies=True).values())


def _cheque_tables(spark: SparkSession, root: str, days: Days) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, root, "cheques", days), read_table(spark, root, "cheque_postings", days),
            read_table(spark, root, "accounts", days, daily_copies=True))


def ach_in_report(spark: SparkSession, root: str, days: Days = None, rules: Rules | None = None) -> DataFrame:
    """Incoming batched transfers per receiving own account and sending bank, per day."""
    return fl.ach_in(read_table(spark, root, "ach_credits", days), _rules(spark, rules))


def ach_out_report(spark: SparkSession, root: str, days: Days = None, rules: Rules | None = None) -> DataFrame:
    """Outgoing batched transfers per sending own account and bank, labelled as established (``I``)."""
    return fl.ach_out(read_table(spark, root, "ach_debits", days), _rules(spark, rules))


def ach_out_corrected_report(spark: SparkSession, root: str, days: Days = None,
                             rules: Rules | None = None) -> DataFrame:
    """Outgoing batched transfers labelled as outflows."""
    return fl.ach_out_corrected(read_table(spark, root, "ach_debits", days), _rules(spark, rules))


def cheque_in_plain_report(spark: SparkSession, root: str, days: Days = None,
                           rules: Rules | None = None) -> DataFrame:
    """Cleared ordinary cheques paid into own customers' accounts."""
    return fl.cheque_in_plain(read_table(spark, root, "cheques", days), _rules(spark, rules))


def cheque_in_coded_report(spark: SparkSession, root: str, days: Days = None,
                           rules: Rules | None = None) -> DataFrame:
    """Cleared coded cheques paid into own customers' accounts."""
    return fl.cheque_in_coded(read_table(spark, root, "cheques", days), _rules(spark, rules))


def cheque_out_plain_report(spark: SparkSession, root: str, days: Days = None,
                            rules: Rules | None = None) -> DataFrame:
    """Cleared ordinary cheques paid to other banks, grouped as the established report groups them."""
    return fl.cheque_out_plain(*_cheque_tables(spark, root, days), _rules(spark, rules))


def cheque_out_plain_corrected_report(spark: SparkSession, root: str, days: Days = None,
                                      rules: Rules | None = None) -> DataFrame:
    """Cleared ordinary cheques paid to other banks with unique output keys."""
    return fl.cheque_out_plain_corrected(*_cheque_tables(spark, root, days), _rules(spark, rules))


def cheque_out_coded_report(spark: SparkSession, root: str, days: Days = None,
                            rules: Rules | None = None) -> DataFrame:
    """Posted amounts of cleared coded cheques paid to other banks."""
    return fl.cheque_out_coded(*_cheque_tables(spark, root, days), _rules(spark, rules))


def _rtgs_tables(spark: SparkSession, root: str, days: Days) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "rtgs_messages", days), read_table(spark, root, "code_list", days, daily_copies=True)


def rtgs_in_report(spark: SparkSession, root: str, days: Days = None, rules: Rules | None = None) -> DataFrame:
    """Settlement credits per ordering account and named ordering bank."""
    return fl.rtgs_in(*_rtgs_tables(spark, root, days), _rules(spark, rules))


def rtgs_out_report(spark: SparkSession, root: str, days: Days = None, rules: Rules | None = None) -> DataFrame:
    """The established 'outgoing' settlement report (credits to the bank, labelled ``I``)."""
    return fl.rtgs_out(*_rtgs_tables(spark, root, days), _rules(spark, rules))


def rtgs_in_corrected_report(spark: SparkSession, root: str, days: Days = None,
                             rules: Rules | None = None) -> DataFrame:
    """Settlement credits per own beneficiary account and named ordering bank."""
    return fl.rtgs_in_corrected(*_rtgs_tables(spark, root, days), _rules(spark, rules))


def rtgs_out_corrected_report(spark: SparkSession, root: str, days: Days = None,
                              rules: Rules | None = None) -> DataFrame:
    """Settlement debits sent by the bank per ordering account and named beneficiary bank."""
    return fl.rtgs_out_corrected(*_rtgs_tables(spark, root, days), _rules(spark, rules))


def pos_in_report(spark: SparkSession, root: str, days: Days = None, rules: Rules | None = None) -> DataFrame:
    """Merchant settlements per merchant account and provider."""
    return fl.pos_in(read_table(spark, root, "merchant_settlements", days), _rules(spark, rules))


def pos_in_corrected_report(spark: SparkSession, root: str, days: Days = None,
                            rules: Rules | None = None) -> DataFrame:
    """Merchant settlements with the IBAN fully trimmed and the rail label unified."""
    return fl.pos_in_corrected(read_table(spark, root, "merchant_settlements", days), _rules(spark, rules))


def _card_job(spec_fn, spark: SparkSession, root: str, days: Days, rules: Rules | None) -> DataFrame:
    return spec_fn(read_table(spark, root, "card_txns", days), _registry(spark, root, days), _rules(spark, rules))


def pos_out_report(spark: SparkSession, root: str, days: Days = None, rules: Rules | None = None) -> DataFrame:
    """Successful shop and internet purchases per card branch, customer and acquirer."""
    return _card_job(fl.pos_out, spark, root, days, rules)


def pos_out_corrected_report(spark: SparkSession, root: str, days: Days = None,
                             rules: Rules | None = None) -> DataFrame:
    """Shop and internet purchases with both spellings of terminal type 5."""
    return _card_job(fl.pos_out_corrected, spark, root, days, rules)


def switch_in_report(spark: SparkSession, root: str, days: Days = None, rules: Rules | None = None) -> DataFrame:
    """Card-switch inflows per branch, party and BIN, as established."""
    return _card_job(fl.switch_in, spark, root, days, rules)


def switch_in_corrected_report(spark: SparkSession, root: str, days: Days = None,
                               rules: Rules | None = None) -> DataFrame:
    """Card-switch inflows per padded branch, party and BIN."""
    return _card_job(fl.switch_in_corrected, spark, root, days, rules)


def switch_out_report(spark: SparkSession, root: str, days: Days = None, rules: Rules | None = None) -> DataFrame:
    """Non-local outflows from own cards per card branch, party and bank."""
    return _card_job(fl.switch_out, spark, root, days, rules)


def switch_out_corrected_report(spark: SparkSession, root: str, days: Days = None,
                                rules: Rules | None = None) -> DataFrame:
    """Non-local outflows from own cards, consistently trimmed, with a padded branch."""
    return _card_job(fl.switch_out_corrected, spark, root, days, rules)


def daily_ledger_report(spark: SparkSession, root: str, days: Days = None,
                        rules: Rules | None = None) -> DataFrame:
    """All twelve flows, as established, for every day read."""
    return lg.ledger(load_sources(spark, root, days, lg.LEDGER_TABLES, daily_copies=True), _rules(spark, rules), corrected=False)


def daily_ledger_corrected_report(spark: SparkSession, root: str, days: Days = None,
                                  rules: Rules | None = None) -> DataFrame:
    """All twelve flows with every suspected logic error corrected, so directions can be netted."""
    return lg.ledger(load_sources(spark, root, days, lg.LEDGER_TABLES, daily_copies=True), _rules(spark, rules), corrected=True)


def flow_control_totals_report(spark: SparkSession, root: str, days: Days = None,
                               rules: Rules | None = None) -> DataFrame:
    """Control totals per business day and flow of the established ledger."""
    return lg.flow_control_totals(daily_ledger_report(spark, root, days, rules))


def flow_preview_report(spark: SparkSession, root: str, days: Days = None, rules: Rules | None = None) -> DataFrame:
    """One sample row per flow of the established ledger, in a fixed order."""
    return lg.flow_preview(daily_ledger_report(spark, root, days, rules))


# ------------------------------------------------------------------ the daily run of one flow

FLOW_JOBS = {
    "ach_in": ach_in_report, "ach_out": ach_out_report, "ach_out_corrected": ach_out_corrected_report,
    "cheque_in_plain": cheque_in_plain_report, "cheque_in_coded": cheque_in_coded_report,
    "cheque_out_plain": cheque_out_plain_report, "cheque_out_plain_corrected": cheque_out_plain_corrected_report,
    "cheque_out_coded": cheque_out_coded_report, "rtgs_in": rtgs_in_report, "rtgs_out": rtgs_out_report,
    "rtgs_in_corrected": rtgs_in_corrected_report, "rtgs_out_corrected": rtgs_out_corrected_report,
    "pos_in": pos_in_report, "pos_in_corrected": pos_in_corrected_report, "pos_out": pos_out_report,
    "pos_out_corrected": pos_out_corrected_report, "switch_in": switch_in_report,
    "switch_in_corrected": switch_in_corrected_report, "switch_out": switch_out_report,
    "switch_out_corrected": switch_out_corrected_report,
}


@dataclass(frozen=True)
class FlowRun:
    """One flow for one report day: its rows and the grand total of their amount."""

    day: str
    rows: DataFrame
    total: Decimal | None


def run_flow(spark: SparkSession, root: str, name: str, day: str | None = None, out: str | None = None,
             rules: Rules | None = None) -> FlowRun:
    """Report flow ``name`` for one day (default: the latest day every dated table has).

    Only that day's rows of the dated sources are read, with declared types.
    With ``out`` the rows are written as Parquet partitioned by business_date
    (replacing that day only) and the control total is summed from the day
    as written, which also checks the write; without it the total is one
    aggregate over the flow.
    """
    day = day or latest_complete_day(spark, root)
    rows = FLOW_JOBS[name](spark, root, [day], rules)
    if out is None:
        return FlowRun(day, rows, rows.agg(F.sum("amount")).first()[0])
    write_days(rows, out)
    written = spark.read.schema(rows.schema).parquet(out).where(F.col("business_date") == day)
    return FlowRun(day, rows, written.agg(F.sum("amount")).first()[0])
