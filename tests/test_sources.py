"""Readers: declared schemas, both directory layouts, the report day and the catalog."""

from __future__ import annotations

import contextlib
import io

import os

import pytest
from pyspark.sql import functions as F

from fundflow.plans import flow_jobs
from fundflow.plans import flows as fl
from fundflow.plans.catalog import source_catalog, source_catalog_report
from fundflow.sources import SCHEMAS, SchemaMismatch, latest_complete_day, load_day, read_table, register_views
from fundflow.sources.schemas import DATED_TABLES


def test_declared_types(spark, sf001):
    df = read_table(spark, sf001, "card_txns")
    assert df.schema == SCHEMAS["card_txns"]


def test_missing_declared_column_fails(spark, scratch_dir):
    path = os.path.join(scratch_dir, "root")
    spark.createDataFrame([("a", "b")], "ACNO string, BRANCH string").write.parquet(f"{path}/accounts")
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, "accounts")


def test_day_filter_reaches_the_scan(spark, sf001):
    df = read_table(spark, sf001, "ach_credits", ["260305"]).select("Amount")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    plan = buf.getvalue()
    assert "PushedFilters" in plan and "260305" in plan


def test_both_layouts_round_trip(spark, sf001, scratch_dir):
    days = ["260301", "260302"]
    flat = os.path.join(scratch_dir, "flat")
    dated = os.path.join(scratch_dir, "dated")
    for name in ("ach_credits", "debit_cards"):
        df = read_table(spark, sf001, name)
        if name in DATED_TABLES:
            df = df.where(F.col("business_date").isin(days))
            df.write.partitionBy("business_date").parquet(f"{flat}/{name}")
            for d in days:
                df.where(F.col("business_date") == d).drop("business_date").write.parquet(f"{dated}/{d}/{name}")
        else:
            df.write.parquet(f"{flat}/{name}")
            for d in days:
                df.write.parquet(f"{dated}/{d}/{name}")
    a = fl.ach_in(read_table(spark, flat, "ach_credits", days))
    b = fl.ach_in(read_table(spark, dated, "ach_credits", days, layout="dated"))
    c = fl.ach_in(read_table(spark, sf001, "ach_credits", days))
    assert sorted(a.collect()) == sorted(b.collect()) == sorted(c.collect())
    # without days: every day of a dated table, the latest copy of a registry
    every = read_table(spark, dated, "ach_credits", layout="dated")
    assert sorted(fl.ach_in(every).collect()) == sorted(c.collect())
    assert read_table(spark, dated, "debit_cards", layout="dated").count() == read_table(spark, flat, "debit_cards").count()
    spark.conf.set("spark.fundflow.layout", "dated")
    try:
        assert sorted(flow_jobs.ach_in_report(spark, dated).collect()) == sorted(c.collect())
    finally:
        spark.conf.unset("spark.fundflow.layout")
    # a partition value keeps its leading zeros as a string
    assert read_table(spark, flat, "ach_credits").schema["business_date"].dataType.typeName() == "string"


def test_days_are_read_in_one_scan(spark, scratch_dir):
    root, days = os.path.join(scratch_dir, "days"), ["260301", "260302", "260303"]
    for k, day in enumerate(days):
        cards = spark.createDataFrame([(f"card{k}", "1", "2", "3")], "CARDNO string, ACNO string, BRANCH string, CUSTNO string")
        cards.write.parquet(f"{root}/{day}/debit_cards")
    copies = read_table(spark, root, "debit_cards", days, "dated", daily_copies=True)
    assert sorted((r.copy_day, r.CARDNO) for r in copies.collect()) == [(day, f"card{k}") for k, day in enumerate(days)]
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        copies.explain()
    assert plan.getvalue().count("FileScan") == 1


def test_report_day_from_control_table_or_latest(spark, sf001, scratch_dir):
    control = os.path.join(scratch_dir, "LastDate")
    spark.createDataFrame([("260303", "260304")], "a string, b string").write.parquet(control)
    day, tables = load_day(spark, sf001, control_table=control)
    assert day == "260303"
    assert {r[0] for r in tables["cheques"].select("business_date").distinct().collect()} == {"260303"}
    assert load_day(spark, sf001)[0] == latest_complete_day(spark, sf001)
    two = os.path.join(scratch_dir, "TwoRows")
    spark.createDataFrame([("1", "2"), ("3", "4")], "a string, b string").write.parquet(two)
    with pytest.raises(ValueError):
        load_day(spark, sf001, control_table=two)


def test_catalog_registers_views_and_counts_add_up(spark, sf001):
    counts = {(r.table_name, r.business_date): r.row_count for r in source_catalog_report(spark, sf001).collect()}
    for name in ("card_txns", "accounts"):
        total = sum(v for (t, _), v in counts.items() if t == name)
        assert total == read_table(spark, sf001, name).count()
    assert spark.table("cards").count() == counts[("debit_cards", None)] + counts[("voucher_cards", None)] + \
        counts[("gift_cards", None)]


def test_catalog_fails_when_one_file_lacks_a_column(spark, sf001, scratch_dir):
    accounts = read_table(spark, sf001, "accounts")
    path = os.path.join(scratch_dir, "odd folder", "accounts")
    accounts.withColumn("AccType", F.lit(None).cast("string")).coalesce(1).write.parquet(path)
    counted = source_catalog({"accounts": read_table(spark, os.path.dirname(path), "accounts")}).first()
    assert counted.row_count == accounts.count()  # a column without values is there all the same
    accounts.drop("AccType").coalesce(1).write.mode("append").parquet(path)
    whole = accounts.schema
    with pytest.raises(SchemaMismatch, match="AccType"):
        source_catalog({"accounts": spark.read.schema(whole).parquet(path)})


def test_register_views_with_partitions(spark, sf001):
    names = register_views({"accounts": read_table(spark, sf001, "accounts")}, {"accounts": 4})
    assert names == ["accounts"] and spark.table("accounts").rdd.getNumPartitions() == 4
