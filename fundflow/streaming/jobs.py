"""The streaming jobs.

Each job runs its stream over everything that has arrived (``availableNow``),
resuming from ``work_dir`` when it already holds a checkpoint, and returns the
sink table's current rows.  With ``interval`` the stream instead keeps running
in the background (``spark.streams.active``) with a micro-batch every
interval, and the returned rows are the table as it stands.  ``work_dir`` must be on
shared storage; by default a fresh folder under the session's checkpoint
directory is used.

State is kept without a watermark where the reports promise that no late row
is dropped; on a cluster these jobs should run with the RocksDB state store
provider so the state lives on local disk rather than the JVM heap.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundflow.functions import account_cut, prefix, strip
from fundflow.operators.aggregate import FLOW_AMOUNT, WIDE_AMOUNT
from fundflow.rules import Rules
from fundflow.session import run_folder
from fundflow.sources.schemas import SCHEMAS
from fundflow.streaming.sinks import UpsertTable, run_stream, table_stream

HOUR_MICROS = 3_600_000_000


def _utc_hour(ts: str) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / HOUR_MICROS) * HOUR_MICROS)


def _folders(spark: SparkSession, job: str, work_dir: str | None) -> tuple[str, str]:
    base = (work_dir or run_folder(spark, job)).rstrip("/")
    return f"{base}/checkpoint", f"{base}/table"


def ach_in_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                  max_files_per_trigger: int | None = None, interval: str | None = None,
                  rules: Rules | None = None) -> DataFrame:
    """The incoming batched-transfer report kept current from a stream of credits.

    Running totals per (business_date, party, bank) are kept in the state store
    and upserted into the sink table after each micro-batch.
    """
    rules = rules or Rules.from_conf(spark)
    checkpoint, table = _folders(spark, "ach_in_stream", work_dir)
    credits = table_stream(spark, root, "ach_credits", max_files_per_trigger)
    rows = credits.select("business_date", account_cut(strip("RecAccNo")).alias("party"),
                          F.col("SenderBank").alias("bank"), "Amount").where(F.col("party") != rules.house_account)
    totals = rows.groupBy("business_date", "party", "bank").agg(F.sum("Amount").cast(FLOW_AMOUNT).alias("amount"))
    sink = UpsertTable(table, ["business_date", "party", "bank"],
                       "business_date string, party string, bank string, amount decimal(30,0)")
    run_stream(totals.writeStream.outputMode("update").foreachBatch(sink.upsert), checkpoint, interval)
    return sink.rows(spark).select("business_date", F.lit("ach_in").alias("flow"), F.lit("paya").alias("source"),
                          F.lit("I").alias("direction"), "party", "bank", F.lit(None).cast("string").alias("branch"),
                          "amount")


def card_txn_stream_dedupe(spark: SparkSession, root: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None, interval: str | None = None) -> DataFrame:
    """Append each new switch-log transaction once (by TxnSeq) to a deduplicated table."""
    checkpoint, table = _folders(spark, "card_txn_stream_dedupe", work_dir)
    txns = table_stream(spark, root, "card_txns", max_files_per_trigger)
    unique = txns.dropDuplicates(["TxnSeq"])
    sink = unique.writeStream.outputMode("append").format("parquet").option("path", table)
    run_stream(sink, checkpoint, interval)
    try:
        return spark.read.parquet(table)
    except AnalysisException:  # a background stream that has not committed a batch yet
        return spark.createDataFrame([], SCHEMAS["card_txns"])


def card_velocity_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None, interval: str | None = None,
                         min_txns: int = 5) -> DataFrame:
    """Alerts for cards with ``min_txns`` or more successful transactions in a fixed 10-minute window.

    Transactions are deduplicated by TxnSeq in the state store, counted per
    (card, window) with no lateness cut-off, and each window is written to the
    alert table once it reaches the threshold (and again when its count grows).
    """
    checkpoint, table = _folders(spark, "card_velocity_stream", work_dir)
    txns = table_stream(spark, root, "card_txns", max_files_per_trigger)
    ok = txns.where((strip("SuccessOrFailure") == "S") & strip("CardNo").isNotNull()).dropDuplicates(["TxnSeq"])
    counts = ok.groupBy(strip("CardNo").alias("pan"), F.window("TxnTime", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("txns"))

    sink = UpsertTable(table, ["pan", "window_start"], "pan string, window_start timestamp, txns bigint")

    def alerts(batch: DataFrame, epoch_id: int) -> None:
        sink.upsert(batch.where(F.col("txns") >= min_txns).select(
            "pan", F.col("w.start").alias("window_start"), "txns"), epoch_id)

    run_stream(counts.writeStream.outputMode("update").foreachBatch(alerts), checkpoint, interval)
    return sink.rows(spark)


def cheque_status_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None, interval: str | None = None) -> DataFrame:
    """The latest status of every cheque, upserted into a state table as clearing rows arrive.

    The state per cheque holds its first and last day, the set of days seen and
    the greatest (day, status, amount), so the result does not depend on the
    order in which rows arrive.
    """
    checkpoint, table = _folders(spark, "cheque_status_stream", work_dir)
    cheques = table_stream(spark, root, "cheques", max_files_per_trigger)
    state = cheques.groupBy(strip("OrderTrackNo").alias("track_no")).agg(
        F.min("business_date").alias("first_day"),
        F.max("business_date").alias("last_day"),
        F.collect_set("business_date").alias("days"),
        F.max(F.struct("business_date", "ChqFinalStat", "Amount")).alias("r"),
    )

    sink = UpsertTable(table, ["track_no"], "track_no string, first_day string, last_day string, days_seen bigint, "
                                            "status string, amount decimal(20,0)")

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        sink.upsert(batch.select(
            "track_no", "first_day", "last_day", F.size("days").cast("bigint").alias("days_seen"),
            F.col("r.ChqFinalStat").alias("status"), F.col("r.Amount").alias("amount")), epoch_id)

    run_stream(state.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, interval)
    return sink.rows(spark)


def rtgs_intraday_position_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                                  max_files_per_trigger: int | None = None, interval: str | None = None,
                  rules: Rules | None = None) -> DataFrame:
    """The bank's settlement inflow and outflow per day and UTC hour, with the running net of the day."""
    rules = rules or Rules.from_conf(spark)
    checkpoint, table = _folders(spark, "rtgs_intraday_position", work_dir)
    msgs = table_stream(spark, root, "rtgs_messages", max_files_per_trigger)
    order, benef = strip("OrderOfSwiftCode"), strip("BeneficiarySwiftCode")
    inflow = (benef == rules.own_bic) & (order != rules.own_bic)
    outflow = (order == rules.own_bic) & (benef != rules.own_bic)
    rows = msgs.where(inflow | outflow).select(
        "business_date", _utc_hour("ValueTime").alias("hour"),
        F.when(inflow, F.col("Amount")).alias("in_amt"), F.when(outflow, F.col("Amount")).alias("out_amt"))
    totals = rows.groupBy("business_date", "hour").agg(
        F.coalesce(F.sum("in_amt"), F.lit(0)).cast(WIDE_AMOUNT).alias("inflow"),
        F.coalesce(F.sum("out_amt"), F.lit(0)).cast(WIDE_AMOUNT).alias("outflow"))
    sink = UpsertTable(table, ["business_date", "hour"],
                       "business_date string, hour timestamp, inflow decimal(38,0), outflow decimal(38,0)")
    run_stream(totals.writeStream.outputMode("update").foreachBatch(sink.upsert), checkpoint, interval)
    w = Window.partitionBy("business_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return sink.rows(spark).withColumn("cum_net", F.sum(F.col("inflow") - F.col("outflow")).over(w).cast(WIDE_AMOUNT))


def switch_stream_hourly_totals(spark: SparkSession, root: str, work_dir: str | None = None,
                                max_files_per_trigger: int | None = None, interval: str | None = None) -> DataFrame:
    """Hourly successful card volume per process class, updated as late rows arrive."""
    checkpoint, table = _folders(spark, "switch_stream_hourly_totals", work_dir)
    txns = table_stream(spark, root, "card_txns", max_files_per_trigger)
    ok = txns.where(strip("SuccessOrFailure") == "S")
    totals = ok.groupBy(_utc_hour("TxnTime").alias("window_start"), prefix(strip("ProcessCode"), 2).alias("proc")) \
        .agg(F.count(F.lit(1)).alias("txns"), F.sum("Amount").cast(WIDE_AMOUNT).alias("amount"))
    sink = UpsertTable(table, ["window_start", "proc"],
                       "window_start timestamp, proc string, txns bigint, amount decimal(38,0)")
    run_stream(totals.writeStream.outputMode("update").foreachBatch(sink.upsert), checkpoint, interval)
    return sink.rows(spark)
