"""The daily ledger: laws, the batch writer, reruns and resumption."""

from __future__ import annotations

import os
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import rows_of_spark
from fundflow.plans import flow_jobs
from fundflow.plans.ledger import flow_control_totals, read_control, read_ledger, write_ledger
from fundflow.sources.schemas import DATED_TABLES, UNDATED_TABLES


def test_ledger_restricted_to_a_flow_is_that_flow(spark, sf001):
    rows = flow_jobs.daily_ledger_report(spark, sf001)
    for name, job in (("rtgs_out", flow_jobs.rtgs_out_report), ("switch_in", flow_jobs.switch_in_report),
                      ("cheque_out_plain", flow_jobs.cheque_out_plain_report)):
        assert rows_of_spark(rows.where(F.col("flow") == name)) == rows_of_spark(job(spark, sf001))


def test_corrected_ledger_directions(spark, sf001):
    rows = flow_jobs.daily_ledger_corrected_report(spark, sf001)
    got = {(r.flow, r.direction) for r in rows.select("flow", "direction").distinct().collect()}
    outflows = {"ach_out", "cheque_out_plain", "cheque_out_coded", "rtgs_out", "pos_out", "switch_out"}
    assert all((d == "O") == (f in outflows) for f, d in got)


def test_corrected_flows_have_unique_keys(spark, sf001):
    rows = flow_jobs.daily_ledger_corrected_report(spark, sf001)
    dup = rows.groupBy("flow", "business_date", "party", "bank", "branch").count().where("count > 1")
    assert dup.count() == 0


def test_writer_partitions_reruns_and_resumes(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "ledger_out")
    days = ["260301", "260302", "260303"]
    write_ledger(spark, sf001, out, days[:2], days_per_job=1)
    ledger_path = f"{out}/ledger"
    assert sorted(d for d in os.listdir(ledger_path) if d.startswith("business_date=")) == \
        [f"business_date={d}" for d in days[:2]]
    first = rows_of_spark(read_ledger(spark, ledger_path))
    # resume: asking for all three days writes only the third; the first two are untouched
    mtime = os.path.getmtime(f"{ledger_path}/business_date=260301")
    totals = write_ledger(spark, sf001, out, days)
    assert os.path.getmtime(f"{ledger_path}/business_date=260301") == mtime
    written = read_ledger(spark, ledger_path)
    assert {r[0] for r in written.select("business_date").distinct().collect()} == set(days)
    # no day is written twice and the control totals match the written rows
    control = rows_of_spark(totals)
    assert control == rows_of_spark(flow_control_totals(written).where(F.col("business_date").isin(days))
                                    .select("business_date", "flow", "total_amount", "result_rows", "amount_rows"))
    # rerunning one day overwrites only that day
    write_ledger(spark, sf001, out, ["260302"], rerun=True)
    again = rows_of_spark(read_ledger(spark, ledger_path).where(F.col("business_date") != "260303"))
    assert again == first
    assert read_control(spark, f"{out}/control").groupBy("business_date", "flow").count().where("count > 1").count() == 0


def test_per_day_totals_equal_flow_totals(spark, sf001):
    rows = flow_jobs.daily_ledger_report(spark, sf001)
    ach = flow_jobs.ach_in_report(spark, sf001).groupBy("business_date").agg(F.sum("amount").alias("s"))
    totals = flow_control_totals(rows).where(F.col("flow") == "ach_in")
    a = {r.business_date: r.s for r in ach.collect()}
    b = {r.business_date: r.total_amount for r in totals.collect()}
    assert a == {k: Decimal(v) for k, v in b.items()}


def test_run_flow_reads_one_day_and_returns_its_total(spark, sf001, scratch_dir):
    from fundflow.plans.flow_jobs import run_flow

    full = flow_jobs.rtgs_in_report(spark, sf001).where(F.col("business_date") == "260310")
    want = full.agg(F.sum("amount")).first()[0]
    run = run_flow(spark, sf001, "rtgs_in", "260310")
    assert run.day == "260310" and run.total == want
    out = os.path.join(scratch_dir, "rtgs_in")
    written = run_flow(spark, sf001, "rtgs_in", "260310", out=out)
    assert written.total == want
    assert rows_of_spark(read_ledger(spark, out).select(*full.columns)) == rows_of_spark(full)


def test_conformed_log_and_quarantine_writers(spark, sf001, scratch_dir):
    from fundflow.plans.card_reports import split_quarantine, txn_quarantine, write_card_txn_conform
    from fundflow.sources import read_table

    txns = read_table(spark, sf001, "card_txns")
    conform = os.path.join(scratch_dir, "conform")
    write_card_txn_conform(spark, sf001, conform)
    written = spark.read.schema("TxnSeq bigint, business_date string").parquet(conform)
    assert written.count() == txns.count()
    clean, bad = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine")
    split_quarantine(spark, sf001, clean, bad)
    n_bad = spark.read.parquet(bad).count()
    assert n_bad == txn_quarantine(txns).count()
    assert spark.read.parquet(clean).count() + n_bad == txns.count()


def test_modes_keep_apart_and_an_emptied_day_is_replaced(spark, sf001, scratch_dir):
    out, source = os.path.join(scratch_dir, "run"), os.path.join(scratch_dir, "source")
    tables = {t: spark.read.parquet(f"{sf001}/{t}.parquet") for t in (*DATED_TABLES, *UNDATED_TABLES)}
    for name, df in tables.items():
        df.where("business_date != '260303'" if name in DATED_TABLES else "true").write.parquet(f"{source}/{name}.parquet")
    write_ledger(spark, sf001, out, ["260302", "260303"])
    as_written = rows_of_spark(read_ledger(spark, f"{out}/ledger"))
    assert write_ledger(spark, sf001, out, ["260302"], corrected=True).count() > 0
    assert rows_of_spark(read_ledger(spark, f"{out}/ledger")) == as_written
    assert read_ledger(spark, f"{out}/ledger_corrected").where("flow = 'ach_out' and direction = 'I'").isEmpty()
    assert write_ledger(spark, source, out, ["260303"], rerun=True).isEmpty()
    left = read_ledger(spark, f"{out}/ledger")
    assert {r[0] for r in left.select("business_date").distinct().collect()} == {"260302"}
