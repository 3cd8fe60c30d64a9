"""Velocity windows, reversals and sessions are exact wherever time is cut."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, duck
from fundflow.plans import sql as reference_sql
from fundflow.plans.card_reports import card_txn_sessions, card_velocity, reversal_matching
from fundflow.sources import read_table


@pytest.mark.parametrize("minutes", [10, 60, 7 * 24 * 60])
def test_velocity_is_exact_for_any_buckets(spark, sf01, minutes):
    con = duck(sf01)
    want = reference_sql.load("card_velocity")
    assert con.execute(f"SELECT count(*) FROM ({want.rstrip().rstrip(';')})").fetchone()[0] > 0
    assert_same_rows(card_velocity(read_table(spark, sf01, "card_txns"), bucket_minutes=minutes), con, want)


def test_reversals_of_a_fixed_price_match_without_pairs(spark):
    # made-up rows: a terminal with one price; purchases every minute for three days, a reversal each hour
    day = "concat('2603', lpad(id div 1440 + 1, 2, '0')) AS business_date"
    time = "timestamp_seconds(1700000000 + id * 60) AS TxnTime"
    fixed = ("'1' AS CardNo", "'S' AS SuccessOrFailure", "'T' AS TerminalId")
    bought = spark.range(0, 4320).selectExpr("id AS TxnSeq", day, time, *fixed, "CAST(5 AS DECIMAL(20,0)) AS Amount")
    back = spark.range(0, 4320, 60).selectExpr("100000 + id AS TxnSeq", day, time, *fixed, "CAST(-5 AS DECIMAL(20,0)) AS Amount")
    late = spark.createDataFrame([(4319 + 1440,), (4319 + 1441,)], "id long").selectExpr(
        "100000 + id AS TxnSeq", day, time, *fixed, "CAST(-5 AS DECIMAL(20,0)) AS Amount")
    got = {r.reversal_seq - 100000: r.original_seq for r in reversal_matching(bought.union(back).union(late)).collect()}
    assert got == {k: k for k in range(0, 4320, 60)} | {4319 + 1440: 4319, 4319 + 1441: None}


def test_reversals_equal_the_reference(spark, sf01):
    assert_same_rows(reversal_matching(read_table(spark, sf01, "card_txns")), duck(sf01),
                     reference_sql.load("reversal_matching"))


def test_sessions_of_equal_times_stay_whole(spark, scratch_dir):
    # made-up rows: per card 300 payments at 60 times, a minute apart; a pause of exactly 30 minutes joins
    rows = spark.range(0, 12_000).selectExpr(
        "id AS TxnSeq", "cast(id % 40 AS string) AS CardNo", "CAST(1 AS DECIMAL(20,0)) AS Amount",
        "timestamp_seconds(1700000000 + (id div 40 % 60) * 60 + if(id div 40 % 60 >= 30, 29 * 60, 0)) AS TxnTime")
    late = spark.createDataFrame([(-1, "7")], "TxnSeq long, CardNo string").selectExpr(
        "TxnSeq", "CardNo", "CAST(NULL AS DECIMAL(20,0)) AS Amount", "timestamp_seconds(1700000000 + 200 * 60) AS TxnTime")
    got = card_txn_sessions(rows.union(rows.limit(50)).union(late).repartition(13)).collect()
    assert sorted((r.pan, r.txns) for r in got) == sorted([(str(k), 300) for k in range(40)] + [("7", 1)])


def test_sessions_equal_the_reference(spark, sf001):
    assert_same_rows(card_txn_sessions(read_table(spark, sf001, "card_txns")), duck(sf001),
                     reference_sql.load("card_txn_sessions"))
