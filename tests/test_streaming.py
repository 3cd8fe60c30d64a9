"""Streaming jobs: final results equal the batch reports, across a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck, rows_of_spark
from fundflow.plans import flow_jobs
from fundflow.plans import sql as reference_sql
from fundflow.plans.cheque_status import cheque_status_report
from fundflow.sources import read_table
from fundflow.streaming import jobs as streams
from fundflow.streaming.sinks import UpsertTable


def _split(spark, src_root, name, dst_root, days):
    """Write a table's rows of ``days`` as new files into ``dst_root/name`` (one file per day)."""
    df = read_table(spark, src_root, name).where(F.col("business_date").isin(days))
    df.repartition(len(days), "business_date").write.mode("append").parquet(f"{dst_root}/{name}")


@pytest.mark.parametrize("name, job, batch", [
    ("ach_credits", streams.ach_in_stream, flow_jobs.ach_in_report),
    ("cheques", streams.cheque_status_stream, cheque_status_report),
])
def test_restart_counts_each_row_once(spark, sf001, scratch_dir, name, job, batch):
    days = sorted(r[0] for r in read_table(spark, sf001, name).select("business_date").distinct().collect())
    src = os.path.join(scratch_dir, "incoming")
    work = os.path.join(scratch_dir, "work")
    _split(spark, sf001, name, src, days[:12])
    job(spark, src, work_dir=work, max_files_per_trigger=3)        # first run, then a stop
    _split(spark, sf001, name, src, days[12:])
    final = job(spark, src, work_dir=work, max_files_per_trigger=3)  # restart from the checkpoint
    assert rows_of_spark(final) == rows_of_spark(batch(spark, sf001))


def test_upserts_survive_new_bases_and_replays(spark, scratch_dir):
    table = UpsertTable(os.path.join(scratch_dir, "t"), ["k"], "k string, v long", batches_per_base=3)
    assert table.rows(spark).isEmpty()
    for epoch in [*range(6), 5, 6, 7, 7]:  # batches 5 and 7 are replayed
        table.upsert(spark.createDataFrame([("all", epoch), (f"only {epoch}", epoch)], "k string, v long"), epoch)
    assert {r.k: r.v for r in table.rows(spark).collect()} == {"all": 7} | {f"only {e}": e for e in range(8)}
    assert sorted(f for f in os.listdir(f"{table.path}_base") if "=" in f) == ["upto=2", "upto=5"]


def test_dedupe_stream_keeps_one_copy(spark, sf001, scratch_dir):
    out = streams.card_txn_stream_dedupe(spark, sf001, work_dir=os.path.join(scratch_dir, "w"))
    txns = read_table(spark, sf001, "card_txns")
    assert out.count() == txns.select("TxnSeq").distinct().count()
    assert out.schema == txns.schema


def test_background_mode_keeps_running_until_stopped(spark, sf001, scratch_dir):
    import time

    work = os.path.join(scratch_dir, "bg")
    streams.switch_stream_hourly_totals(spark, sf001, work_dir=work, interval="1 second")
    running = [q for q in spark.streams.active if q.isActive]
    assert running
    deadline = time.time() + 60
    while time.time() < deadline and not any(q.lastProgress for q in running):
        time.sleep(1)
    for q in running:
        q.processAllAvailable()
        q.stop()
    final = streams.switch_stream_hourly_totals(spark, sf001, work_dir=work)   # resumes, nothing new
    assert_same_rows(final, duck(sf001), reference_sql.load("switch_stream_hourly_totals"))
