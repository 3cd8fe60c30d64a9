"""The daily ledger: every flow report of a day in one table.

:func:`ledger` unions the twelve flows (as written, or corrected).  Flows of
one source run as fused plans: the three card flows scan the switch log and
join the card registry once, the two incoming and the two outgoing cheque
flows each share one scan, and the two settlement flows one scan and
bank-directory lookup.
:func:`write_ledger` is the batch entry point of the
daily run: it writes the ledger as Parquet partitioned by ``business_date``,
overwriting only the days it writes, records each finished day with its
per-flow control totals in a control table beside the ledger, and on a rerun
skips the days already recorded, so a stopped backfill resumes where it
stopped and no day is written twice.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.operators.aggregate import WIDE_AMOUNT
from fundflow.operators.lookups import card_registry
from fundflow.operators.output import write_days, written_days
from fundflow.plans import flows as fl
from fundflow.rules import Rules
from fundflow.sources.schemas import DATED_TABLES
from fundflow.sources.tables import delivered_days, load_day, load_sources

LEDGER_TABLES = (
    "card_txns", "ach_credits", "ach_debits", "cheques", "cheque_postings", "rtgs_messages",
    "merchant_settlements", "debit_cards", "voucher_cards", "gift_cards", "accounts", "code_list",
)

FLOW_NAMES = (
    "ach_in", "ach_out", "cheque_in_plain", "cheque_in_coded", "cheque_out_plain", "cheque_out_coded",
    "rtgs_in", "rtgs_out", "pos_out", "pos_in", "switch_in", "switch_out",
)


def ledger(t: dict[str, DataFrame], rules: Rules = Rules(), corrected: bool | None = None) -> DataFrame:
    """Union (duplicates kept) of the twelve flow reports over the given source tables.

    ``corrected`` picks the corrected flows; when None it follows ``rules.mode``.
    """
    if corrected is None:
        corrected = rules.mode == "corrected"
    registry = card_registry(t["debit_cards"], t["voucher_cards"], t["gift_cards"])
    post, acc = t["cheque_postings"], t["accounts"]
    if corrected:
        parts = [
            fl.ach_in(t["ach_credits"], rules),
            fl.ach_out_corrected(t["ach_debits"], rules),
            fl.cheque_in_flows(t["cheques"], rules),
            fl.cheque_out_flows(t["cheques"], post, acc, rules, corrected=True),
            fl.rtgs_flows(t["rtgs_messages"], t["code_list"], fl.rtgs_specs(rules, corrected=True), rules),
            fl.pos_in_corrected(t["merchant_settlements"], rules),
            fl.card_flows(t["card_txns"], registry,
                          [fl.POS_OUT_CORRECTED, fl.SWITCH_IN_CORRECTED, fl.SWITCH_OUT_CORRECTED], rules),
        ]
    else:
        parts = [
            fl.ach_in(t["ach_credits"], rules),
            fl.ach_out(t["ach_debits"], rules),
            fl.cheque_in_flows(t["cheques"], rules),
            fl.cheque_out_flows(t["cheques"], post, acc, rules, corrected=False),
            fl.rtgs_flows(t["rtgs_messages"], t["code_list"], fl.rtgs_specs(rules, corrected=False), rules),
            fl.pos_in(t["merchant_settlements"], rules),
            fl.card_flows(t["card_txns"], registry, [fl.POS_OUT, fl.SWITCH_IN, fl.SWITCH_OUT], rules),
        ]
    return reduce(DataFrame.unionByName, parts)


def flow_control_totals(ledger_rows: DataFrame) -> DataFrame:
    """Per (business_date, flow): grand amount (NULL when all NULL), result rows, rows with an amount."""
    return ledger_rows.groupBy("business_date", "flow").agg(
        F.sum("amount").cast(WIDE_AMOUNT).alias("total_amount"),
        F.count(F.lit(1)).alias("result_rows"),
        F.count("amount").alias("amount_rows"),
    )


def flow_preview(ledger_rows: DataFrame) -> DataFrame:
    """One sample row per flow: the first by (business_date, party, bank, branch, amount), NULLs first.

    Computed as a ``min`` over a struct (struct order is field by field with
    NULLs first), which Spark aggregates partially per task; no flow's rows are
    sorted in a single task.
    """
    order = ["business_date", "party", "bank", "branch", "amount", "source", "direction"]
    first = ledger_rows.groupBy("flow").agg(F.min(F.struct(*order)).alias("r"))
    return first.select(
        "r.business_date", "flow", "r.source", "r.direction", "r.party", "r.bank", "r.branch", "r.amount"
    )


# ------------------------------------------------------------------ batch writer

LEDGER_SCHEMA = ("flow string, source string, direction string, party string, bank string, branch string, "
                 "amount decimal(30,0), business_date string")
CONTROL_SCHEMA = ("flow string, total_amount decimal(38,0), result_rows bigint, amount_rows bigint, "
                  "business_date string")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """A written ledger, with ``business_date`` read as the string it is (partition values such as
    ``010203`` keep their leading zeros)."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).where(F.col("flow").isNotNull())


def read_control(spark: SparkSession, path: str) -> DataFrame:
    """The control totals written beside a ledger."""
    return spark.read.schema(CONTROL_SCHEMA).parquet(path).where(F.col("flow").isNotNull())


def _write_chunk(rows: DataFrame, days: list[str], ledger_path: str, control_path: str, replace_totals: bool) -> None:
    """Write the ledger ``rows`` of ``days``, then the control totals of what was written."""
    write_days(rows, ledger_path, days=days)
    written = read_ledger(rows.sparkSession, ledger_path).where(F.col("business_date").isin(days))
    write_days(flow_control_totals(written), control_path, append=not replace_totals, days=days)


def write_ledger(
    spark: SparkSession,
    root: str,
    out: str,
    days: str | Iterable[str] | None = None,
    corrected: bool | None = None,
    rules: Rules | None = None,
    rerun: bool = False,
    days_per_job: int = 31,
    layout: str | None = None,
) -> DataFrame:
    """Write the ledger for ``days`` (default: every day of the sources) under ``out``.

    * ``out/ledger``   Parquet partitioned by business_date; only written days are replaced;
    * ``out/control``  one row per (business_date, flow) with control totals, appended
      after the day's ledger partition is complete.

    The corrected ledger has folders of its own, ``out/ledger_corrected`` and
    ``out/control_corrected``.  A day without rows is recorded too, and a rerun that finds none
    empties the day's partition.

    Days already in the control table are skipped unless ``rerun`` is set, in
    which case they are recomputed and their partitions overwritten.  Pending
    days are written ``days_per_job`` at a time (one Spark job per chunk; a
    stop loses at most the chunk in progress).  Returns the control totals of
    the requested days.
    """
    rules = rules or Rules.from_conf(spark)
    if corrected is None:
        corrected = rules.mode == "corrected"
    ledger_path, control_path = (f"{out.rstrip('/')}/{kind}{'_corrected' * corrected}" for kind in ("ledger", "control"))
    if days is None:
        every_day = reduce(DataFrame.union, [
            delivered_days(spark, root, name, layout) for name in DATED_TABLES]).distinct()
        wanted = sorted(r["business_date"] for r in every_day.collect())
    else:
        wanted = sorted([days] if isinstance(days, str) else set(days))
    done = set() if rerun else written_days(spark, control_path)
    pending = [d for d in wanted if d not in done]
    step = max(1, days_per_job)
    for i in range(0, len(pending), step):
        chunk = pending[i:i + step]
        # a chunk holding every day of the sources needs no day filter at all
        whole = days is None and len(chunk) == len(wanted)
        rows = ledger(load_sources(spark, root, None if whole else chunk, LEDGER_TABLES, layout, daily_copies=True), rules, corrected)
        # a rerun replaces the chunk's control rows; a first run appends them
        _write_chunk(rows, chunk, ledger_path, control_path, replace_totals=rerun)
    return read_control(spark, control_path).where(F.col("business_date").isin(wanted)).select(
        "business_date", "flow", "total_amount", "result_rows", "amount_rows")


def backfill_ledger(spark: SparkSession, root: str, out: str, first: str | None = None, last: str | None = None,
                    rules: Rules | None = None) -> DataFrame:
    """Rebuild the established ledger for the days from ``first`` to ``last`` (default: all days).

    Each day is read from its own folders, ``<root>/<day>/<table>``, with the card and account
    registries and the code list as they stood on that day.  So a day's rows are the same whether it
    is rebuilt alone or with others.  Returns the rows of the range as written under ``out``.
    """
    days = sorted(r["business_date"] for r in reduce(DataFrame.union, [
        delivered_days(spark, root, name, "dated") for name in DATED_TABLES]).distinct().collect())
    days = [d for d in days if (first or d) <= d <= (last or d)]
    write_ledger(spark, root, out, days, corrected=False, rules=rules, rerun=True, layout="dated")
    rows = read_ledger(spark, f"{out.rstrip('/')}/ledger").where(F.col("business_date").isin(days))
    return rows.select("business_date", "flow", "source", "direction", "party", "bank", "branch", "amount")


def daily_ledger_run(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """The daily batch run over every day of the sources, into a fresh folder under the session's
    checkpoint directory: writes the established ledger day by day and returns its control table."""
    from fundflow.session import run_folder

    return write_ledger(spark, root, run_folder(spark, "daily_ledger_run"), rules=rules)


def ledger_of_control_day(spark: SparkSession, root: str, control_table: str, out: str,
                          rules: Rules | None = None) -> DataFrame:
    """The daily run as the bank starts it: the established ledger of the day that a control table names.

    The first column of the one-row Parquet table ``control_table`` is the report day.  Only that
    day's folders, ``<root>/<day>/<table>``, are read.  The ledger and each flow's grand total are
    written under ``out``, as ``write_ledger`` lays them out; returned is the day's ledger as written.
    """
    day, tables = load_day(spark, root, control_table=control_table, layout="dated")
    rows = ledger(tables, rules or Rules.from_conf(spark), corrected=False)
    _write_chunk(rows, [day], f"{out.rstrip('/')}/ledger", f"{out.rstrip('/')}/control", replace_totals=True)
    return read_ledger(spark, f"{out.rstrip('/')}/ledger").where(F.col("business_date") == day).select(rows.columns)


def daily_ledger_restart(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """A rehearsal of a daily run that stops half-way: returns the control table after the restart.

    The first call writes the earlier half of the days.  The second one finds them in the control
    table and writes only the others.
    """
    from fundflow.session import run_folder

    out = run_folder(spark, "daily_ledger_restart")
    days = sorted(r["business_date"] for r in delivered_days(spark, root, "card_txns").collect())
    write_ledger(spark, root, out, days[:len(days) // 2], rules=rules)
    return write_ledger(spark, root, out, rules=rules)
