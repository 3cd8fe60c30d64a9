"""The corrected ledger seen from its source rows: by the day of the payment, and row by row.

:func:`write_event_ledger` keeps a ledger by the day payments happened.  Rows that arrive days later
are added to the earlier days that they belong to.  :func:`audit_trail` lists every source row behind
every ledger line.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions import prefix, strip, strip_left
from fundflow.functions.dates import date_to_day
from fundflow.operators.aggregate import FLOW_AMOUNT, WIDE_AMOUNT
from fundflow.operators.lookups import card_registry
from fundflow.operators.output import write_days
from fundflow.plans import flows as fl
from fundflow.plans.ledger import LEDGER_TABLES, ledger, read_ledger, write_ledger
from fundflow.rules import Rules
from fundflow.session import run_folder
from fundflow.sources.schemas import DATED_TABLES
from fundflow.sources.tables import delivered_days, load_sources

# ------------------------------------------------------------------ by the day of the payment

LINE = ("flow", "source", "direction", "party", "bank", "branch")
PARTS_SCHEMA = ("event_day string, flow string, source string, direction string, party string, bank string, "
                "branch string, amount decimal(30,0), business_date string")
EVENT_SCHEMA = ("flow string, source string, direction string, party string, bank string, branch string, "
                "amount decimal(30,0), event_day string")


def _utc_day(time: str) -> Column:
    return date_to_day(F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int")))


def with_event_days(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The sources with ``event_day``, the day on which each payment happened.

    Credits name it in their tracking number, debits in their trace number, cheques as clearing day and
    card transactions by their time.  Where that is no day label, and in all other tables, it is the
    day of delivery.
    """
    days = {"ach_credits": prefix(strip_left("TrackID"), 6), "ach_debits": strip("TraceId"),
            "cheques": F.col("Hisdate"), "card_txns": _utc_day("TxnTime")}
    own = F.col("business_date")
    return {name: df.withColumn("event_day", F.when(days[name].rlike("^[0-9]{6}\\z"), days[name]).otherwise(own) if name in days else own)
            if name in DATED_TABLES else df for name, df in tables.items()}


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows under ``path``, without the marks of finished days; none before the first write."""
    try:
        return spark.read.schema(schema).parquet(path).where(F.col("flow").isNotNull())
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_event_ledger(spark: SparkSession, root: str, out: str, days: Iterable[str] | None = None, rules: Rules | None = None,
                       days_per_job: int = 1) -> DataFrame:
    """Add the deliveries of ``days`` (default: all) to the ledger by event day under ``out``.

    * ``out/deliveries``  what each delivery adds, partitioned by business_date;
    * ``out/ledger``      the ledger, partitioned by event_day.

    A delivery is summed and replaces its own earlier part, so one that is replayed counts once.  Then
    the event days that it touches, or touched before, are summed anew from the parts.  Deliveries may
    come in any order.  Returns the whole ledger as written.
    """
    rules, out = rules or Rules.from_conf(spark), out.rstrip("/")
    if days is None:
        days = {r["business_date"] for r in reduce(DataFrame.union, [delivered_days(spark, root, n) for n in DATED_TABLES]).distinct().collect()}
        days = sorted(days)
    days = list(days)
    for i in range(0, len(days), days_per_job):
        chunk = days[i:i + days_per_job]
        delivered = F.col("business_date").isin(chunk)
        before = {r[0] for r in _written(spark, f"{out}/deliveries", PARTS_SCHEMA).where(delivered).select("event_day").distinct().collect()}
        tables = with_event_days(load_sources(spark, root, chunk, LEDGER_TABLES, daily_copies=True))
        write_days(ledger(tables, rules, corrected=True), f"{out}/deliveries", days=chunk)
        parts = _written(spark, f"{out}/deliveries", PARTS_SCHEMA)
        touched = sorted(before | {r[0] for r in parts.where(delivered).select("event_day").distinct().collect()})
        if touched:
            rows = parts.where(F.col("event_day").isin(touched)).groupBy("event_day", *LINE).agg(F.sum("amount").cast(FLOW_AMOUNT).alias("amount"))
            write_days(rows, f"{out}/ledger", days=touched, by="event_day")
    return _written(spark, f"{out}/ledger", EVENT_SCHEMA).select("event_day", *LINE, "amount")


def event_day_ledger_run(spark: SparkSession, root: str, days_per_job: int = 10) -> DataFrame:
    """The ledger by event day, written delivery after delivery into a fresh folder under the session's
    checkpoint directory.  Old deliveries are taken ten at a time."""
    return write_event_ledger(spark, root, run_folder(spark, "event_day_ledger"), days_per_job=days_per_job)


# ------------------------------------------------------------------ row by row

SOURCE_REFS = {"card_txns": "TxnSeq", "ach_credits": "TrackID", "ach_debits": "PayId", "cheques": "OrderTrackNo",
               "rtgs_messages": "MsgRef", "merchant_settlements": "SettleRef"}


def audit_trail(tables: dict[str, DataFrame], rules: Rules = Rules()) -> DataFrame:
    """Every source row behind every line of the corrected ledger, with the amount that it adds.

    One row for each time that the sum counts a source row: lookups that match it several times give
    several.  ``source_ref`` is the row's own reference, such as its tracking number.  The amounts of a
    line add up to the ledger's.  Rows of a busy card are split over tasks at the registry join.
    """
    t = {name: df.withColumn("source_ref", F.col(SOURCE_REFS[name]).cast("string")) if name in SOURCE_REFS else df
         for name, df in tables.items()}
    cards = card_registry(t["debit_cards"], t["voucher_cards"], t["gift_cards"])
    lookups = (t["cheque_postings"], t["accounts"])
    rows = reduce(DataFrame.unionByName, [
        fl.ach_in(t["ach_credits"], rules),
        fl.ach_out_corrected(t["ach_debits"], rules),
        fl.cheque_in_flows(t["cheques"], rules),
        fl.cheque_out_plain_corrected(t["cheques"], *lookups, rules),
        fl.cheque_out_coded(t["cheques"], *lookups, rules),
        fl.rtgs_flows(t["rtgs_messages"], t["code_list"], fl.rtgs_specs(rules, corrected=True), rules),
        fl.pos_in_corrected(t["merchant_settlements"], rules),
        fl.card_flows(t["card_txns"], cards, [fl.POS_OUT_CORRECTED, fl.SWITCH_IN_CORRECTED, fl.SWITCH_OUT_CORRECTED], rules),
    ])
    return rows.select("business_date", "flow", "party", "bank", "branch", "source_ref", F.col("amount").cast("decimal(20,0)").alias("amount"))


def ledger_audit_trail_report(spark: SparkSession, root: str, days: Iterable[str] | None = None, rules: Rules | None = None) -> DataFrame:
    """The source rows behind the corrected ledger of ``days`` (default: all)."""
    return audit_trail(load_sources(spark, root, days, LEDGER_TABLES, daily_copies=True), rules or Rules.from_conf(spark))


# ------------------------------------------------------------------ as written against corrected


def correction_impact(written: DataFrame, corrected: DataFrame) -> DataFrame:
    """Both ledgers compared per business day and flow: amounts, their change, rows and directions."""
    def totals(rows: DataFrame, kind: str) -> DataFrame:
        return rows.groupBy("business_date", "flow").agg(
            F.sum("amount").cast(WIDE_AMOUNT).alias(f"{kind}_amount"), F.count(F.lit(1)).alias(f"{kind}_rows"),
            F.min("direction").alias(f"{kind}_direction"))

    both = totals(written, "written").join(totals(corrected, "corrected"), ["business_date", "flow"], "full")
    both = both.fillna(0, ["written_rows", "corrected_rows"]).withColumns(
        {c: F.coalesce(c, F.lit(0)).cast(WIDE_AMOUNT) for c in ("written_amount", "corrected_amount")})
    return both.select("business_date", "flow", "written_amount", "corrected_amount",
                       (F.col("corrected_amount") - F.col("written_amount")).cast(WIDE_AMOUNT).alias("change"),
                       "written_rows", "corrected_rows", "written_direction", "corrected_direction")


def ledger_correction_impact_run(spark: SparkSession, root: str, rules: Rules | None = None) -> DataFrame:
    """Write the established and the corrected ledger, each into a folder of its own, and compare them."""
    out = run_folder(spark, "ledger_correction_impact")
    for corrected in (False, True):
        write_ledger(spark, root, out, corrected=corrected, rules=rules)
    return correction_impact(read_ledger(spark, f"{out}/ledger"), read_ledger(spark, f"{out}/ledger_corrected"))
