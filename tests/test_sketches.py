"""Approximate aggregates within their stated error against exact answers."""

from __future__ import annotations

import math

from conftest import duck
from fundflow.plans import sketches
from fundflow.sources import read_table


def test_distinct_counts_within_five_percent(spark, sf01):
    con = duck(sf01)
    got = {(r.business_date, r.acquirer): r.cards for r in
           sketches.approx_distinct_cards_per_acquirer_report(spark, sf01).collect()}
    want = {(a, b): c for a, b, c in con.execute(
        "SELECT business_date, AcquireBankCode, count(DISTINCT trim(CardNo, ' ')) FROM card_txns "
        "WHERE trim(SuccessOrFailure, ' ') = 'S' GROUP BY 1, 2").fetchall()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)
    got = {r.party: r.senders for r in sketches.approx_distinct_senders_per_account_report(spark, sf01).collect()}
    want = dict(con.execute("SELECT right(trim(RecAccNo, ' '), 13), count(DISTINCT SenderIban) FROM ach_credits "
                            "WHERE RecAccNo IS NOT NULL GROUP BY 1").fetchall())
    assert set(got) == set(want) and all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_large_groups_use_the_sketch(spark):
    # made-up rows: one large group and one small one
    df = spark.range(0, 50_000).selectExpr("CAST(id % 2 AS STRING) AS k", "CAST(id AS STRING) AS v")
    df = df.unionByName(spark.createDataFrame([("small", "a"), ("small", "b"), ("small", "a")], "k string, v string"))
    got = {r.k: r.n for r in sketches.distinct_count(df, ["k"], "v", "n").collect()}
    assert got["small"] == 2
    assert all(abs(got[k] - 25_000) <= 0.05 * 25_000 for k in ("0", "1"))


def test_quantile_ranks_within_one_percent(spark, sf01):
    got = {(r.rail, r.business_date): r for r in sketches.amount_quantiles_by_rail_report(spark, sf01).collect()}
    rows = read_table(spark, sf01, "ach_credits").where("Amount > 0").select("business_date", "Amount").collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.business_date, []).append(r.Amount)
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[("ach_in", day)], name)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (day, name)


def test_heavy_hitters_hold_every_card_above_one_percent(spark, sf01):
    con = duck(sf01)
    exact = con.execute(
        "WITH ok AS (SELECT * FROM card_txns WHERE trim(SuccessOrFailure, ' ') = 'S'), "
        "n AS (SELECT business_date, count(*) AS n FROM ok GROUP BY 1) "
        "SELECT ok.business_date, trim(CardNo, ' '), count(*), any_value(n.n) FROM ok JOIN n USING (business_date) "
        "WHERE CardNo IS NOT NULL GROUP BY 1, 2").fetchall()
    got = {(r.business_date, r.pan): r.txns for r in sketches.heavy_hitter_cards_report(spark, sf01).collect()}
    for day, pan, c, n in exact:
        if c >= 0.01 * n:
            assert abs(got[(day, pan)] - c) <= 0.001 * n
        if (day, pan) in got:
            assert c >= 0.005 * n
    assert not math.isnan(len(got))


def test_parties_of_every_period(spark, scratch_dir):
    """Made-up ledger: two rails, days without one of them, a rerun of one day, and parties that return."""
    rows = [(f"2603{day:02}", rail, f"{rail}{(day * 997 + k) % 9000}") for rail, days in (("a", (1, 3, 4)), ("b", (2, 3)))
            for day in days for k in range(4000 if rail == "a" else 7)] + [("260305", "a", None)]
    ledger = spark.createDataFrame(rows, "business_date string, source string, party string")
    sketches.store_party_summaries(ledger, scratch_dir)
    sketches.store_party_summaries(ledger.where("business_date = '260303'"), scratch_dir)
    stored = spark.read.schema("source string, parties binary, business_date string").parquet(scratch_dir)
    got = {(r.first_day, r.last_day, r.source): r.parties for r in sketches.parties_by_period(stored).collect()}
    days, want = sorted({day for day, _, party in rows if party}), {}
    for first in days:
        for last in days:
            for rail in "ab":
                parties = {p for d, s, p in rows if first <= d <= last and s == rail and p}
                if parties:
                    want[first, last, rail] = len(parties)
    assert set(got) == set(want)
    assert all(abs(got[key] - want[key]) <= 0.05 * want[key] for key in want)
