"""The ledger by event day, days written with their own registry copies, and tables after reruns."""

from __future__ import annotations

import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import rows_of_duck, rows_of_spark
from fundflow.plans import sql as reference_sql
from fundflow.plans.card_reports import split_quarantine
from fundflow.plans.flow_jobs import switch_out_report
from fundflow.plans.ledger import backfill_ledger
from fundflow.sources.schemas import DATED_TABLES, SCHEMAS, UNDATED_TABLES
from fundflow.streaming.sinks import UpsertTable

DAYS = ["260301", "260302", "260303"]
# The day of a payment, for tables that name one.
EVENT = {"ach_credits": "left(ltrim(TrackID, ' '), 6)", "ach_debits": "trim(TraceId, ' ')", "cheques": "Hisdate",
         "card_txns": "strftime(TxnTime, '%y%m%d')"}


@pytest.fixture()
def three_days(spark, sf001, scratch_dir):
    """The first three days in one folder, as flat tables."""
    for name in (*DATED_TABLES, *UNDATED_TABLES):
        rows = spark.read.parquet(f"{sf001}/{name}.parquet")
        rows.where(F.col("business_date").isin(DAYS) if name in DATED_TABLES else F.lit(True)).coalesce(1).write.parquet(f"{scratch_dir}/{name}")
    return scratch_dir


def by_event_day(root):
    """The corrected ledger's SQL over sources whose business day is the day of the payment.

    Cheques and postings meet on the day of delivery, which therefore becomes part of their tracking number.
    """
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in (*UNDATED_TABLES, *DATED_TABLES):
        table = f"read_parquet('{root}/{name}/*.parquet')"
        if name in UNDATED_TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM {table}")
            continue
        day = EVENT.get(name, "business_date")
        event = f"CASE WHEN regexp_full_match({day}, '[0-9]{{6}}') THEN {day} ELSE business_date END"
        if name == "cheque_postings":
            con.execute(f"CREATE VIEW {name} AS SELECT p.* REPLACE (d.event AS business_date, p.business_date || trim(OptionInfo1, ' ') AS OptionInfo1) "
                        f"FROM {table} p JOIN cheque_days d ON d.delivered = p.business_date")
            continue
        track = ", business_date || trim(OrderTrackNo, ' ') AS OrderTrackNo" if name == "cheques" else ""
        if name == "cheques":
            con.execute(f"CREATE TABLE cheque_days AS SELECT DISTINCT business_date AS delivered, {event} AS event FROM {table}")
        con.execute(f"CREATE VIEW {name} AS SELECT * REPLACE ({event} AS business_date{track}) FROM {table}")
    return rows_of_duck(con, reference_sql.full("daily_ledger_corrected"))


def test_each_day_meets_its_own_registry_copy(spark, sf001, scratch_dir):
    """A made-up card moves from branch 7 to branch 8 on the second day, and its account gets a second owner."""
    root = f"{scratch_dir}/days"
    for k, day in enumerate(DAYS[:2]):
        for name in (*DATED_TABLES, *UNDATED_TABLES):
            rows = spark.read.parquet(f"{sf001}/{name}.parquet")
            if name in DATED_TABLES:
                rows = rows.where(F.col("business_date") == day).drop("business_date")
            elif name.endswith("_cards"):
                rows = rows.withColumn("BRANCH", F.lit(str(7 + k)))
            elif name == "accounts" and k:
                rows = rows.union(rows)
            rows.coalesce(1).write.parquet(f"{root}/{day}/{name}")
    together = rows_of_spark(backfill_ledger(spark, root, f"{scratch_dir}/all"))
    alone = [rows_of_spark(backfill_ledger(spark, root, f"{scratch_dir}/{day}", day, day)) for day in DAYS[:2]]
    assert together == alone[0] + alone[1] and alone[0] and alone[1]
    spark.conf.set("spark.fundflow.layout", "dated")
    try:
        branches = {(r.business_date, r.branch) for r in switch_out_report(spark, root).collect() if r.branch}
    finally:
        spark.conf.unset("spark.fundflow.layout")
    assert branches == {("260301", "7"), ("260302", "8")}


def test_quarantine_rows_go_when_a_rerun_finds_none(spark, three_days):
    clean, failed = f"{three_days}/clean", f"{three_days}/failed"
    passed, before = split_quarantine(spark, three_days, clean, failed)
    assert {r[0] for r in before.select("business_date").distinct().collect()} == set(DAYS)
    good = spark.createDataFrame(passed.select(SCHEMAS["card_txns"].names).collect(), SCHEMAS["card_txns"])
    good.write.mode("overwrite").parquet(f"{three_days}/card_txns")
    passed, left = split_quarantine(spark, three_days, clean, failed, days=DAYS[:2])
    assert {r[0] for r in left.select("business_date").distinct().collect()} == {"260303"}
    assert passed.count() == good.count()


def test_stream_table_reads_its_base_alone(spark, scratch_dir):
    table = UpsertTable(os.path.join(scratch_dir, "table"), ["k"], "k string, v int", batches_per_base=2)
    for epoch in range(2):
        table.upsert(spark.createDataFrame([("a", epoch), (f"b{epoch}", 9)], "k string, v int"), epoch)
    later = UpsertTable(os.path.join(scratch_dir, "later"), ["k"], "k string, v int")
    for part in ("_base", "_bases"):  # as after deleting the batches, which the base all covers
        shutil.copytree(table.path + part, later.path + part)
    assert rows_of_spark(later.rows(spark)) == rows_of_spark(table.rows(spark)) == {("a", 1): 1, ("b0", 9): 1, ("b1", 9): 1}
