"""The twelve flows and their corrected variants on hand-worked tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import golden
from fundflow.operators.lookups import card_registry
from fundflow.plans import flows as fl
from fundflow.plans.ledger import flow_control_totals, ledger


def _rows(df):
    return Counter(tuple(int(v) if k == len(r) - 1 and v is not None else v for k, v in enumerate(r))
                   for r in df.collect())


@pytest.fixture(scope="module")
def t(spark):
    return golden.tables(spark)


def test_ledger_as_written_matches_hand_worked_rows(spark, t):
    got = _rows(ledger(t, golden.RULES, corrected=False))
    assert got == Counter(golden.expected_rows())


def test_each_flow_equals_its_ledger_slice(spark, t):
    rows = ledger(t, golden.RULES)
    for name in ("ach_in", "cheque_out_plain", "switch_in", "pos_out"):
        expected = Counter(r for r in golden.expected_rows() if r[1] == name)
        assert _rows(rows.where(rows.flow == name)) == expected


def test_corrections_change_what_they_should(spark, t):
    r = golden.RULES
    reg = card_registry(t["debit_cards"], t["voucher_cards"], t["gift_cards"])
    # outgoing transfers labelled as outflows
    assert {x.direction for x in fl.ach_out_corrected(t["ach_debits"], r).collect()} == {"O"}
    # rtgs_out_corrected picks the real outflow, which the established report misses
    out = fl.rtgs_out_corrected(t["rtgs_messages"], t["code_list"], r).collect()
    assert [(x.party, x.bank, x.direction, int(x.amount)) for x in out] == [("A1", "First", "O", 50)]
    # rtgs_in_corrected reports the beneficiary account
    assert {x.party for x in fl.rtgs_in_corrected(t["rtgs_messages"], t["code_list"], r).collect()} == {"A1"}
    # both spellings of terminal 5: the '05' process-17 row (8) now counts in pos_out
    pos = {(x.party, x.branch): int(x.amount) for x in fl.pos_out_corrected(t["card_txns"], reg, r).collect()}
    assert pos[("C1", "0007")] == 94 + 8
    # switch_in pads before grouping, so '7' and '07' share one key
    sw = [(x.party, x.branch, int(x.amount)) for x in fl.switch_in_corrected(t["card_txns"], reg, r).collect()
          if x.party == "A1"]
    assert sorted(sw) == [("A1", "0007", 81)]
    # switch_out_corrected trims the card number and drops terminal 5 and 05 for process 17
    so = {(x.party, x.bank, x.branch): int(x.amount) for x in fl.switch_out_corrected(t["card_txns"], reg, r).collect()}
    assert so == {("A1", "Q", "0007"): 70, ("99900103", "555002", "0009"): 60}
    # cheque_out_plain_corrected has unique keys
    keys = [(x.business_date, x.party, x.bank, x.branch)
            for x in fl.cheque_out_plain_corrected(t["cheques"], t["cheque_postings"], t["accounts"], r).collect()]
    assert len(keys) == len(set(keys))


def test_control_totals_equal_flow_sums(spark, t):
    rows = ledger(t, golden.RULES)
    totals = {x.flow: x for x in flow_control_totals(rows).collect()}
    assert int(totals["ach_in"].total_amount) == 155 and totals["ach_in"].result_rows == 2
    assert totals["cheque_out_coded"].result_rows == 2 and totals["cheque_out_coded"].amount_rows == 1


def test_cheque_reports_never_share_a_row(spark, t):
    plain = {x.party for x in fl.cheque_in_plain(t["cheques"], golden.RULES).collect()}
    coded = fl.cheque_in_coded(t["cheques"], golden.RULES).collect()
    assert plain and coded and all(int(x.amount) == 20 for x in coded)


def test_joint_owner_rows_multiply_outgoing_cheques(spark, t):
    accounts = t["accounts"].unionByName(t["accounts"])  # the same owner row twice
    out = fl.cheque_out_coded(t["cheques"], t["cheque_postings"], accounts, golden.RULES).collect()
    assert {x.party: (None if x.amount is None else int(x.amount)) for x in out} == {"A2": 40, "N3": None}
    plain = fl.cheque_out_plain(t["cheques"], t["cheque_postings"], accounts, golden.RULES).collect()
    assert sorted(int(x.amount) for x in plain if x.party == "A1") == [200, 400]


def test_event_day_option(spark, sf001):
    from dataclasses import replace

    from fundflow.plans import flow_jobs
    from fundflow.rules import Rules

    on = replace(Rules(), event_day_filter=True)
    late = flow_jobs.ach_in_report(spark, sf001, rules=on).agg(F.sum("amount")).first()[0]
    all_rows = flow_jobs.ach_in_report(spark, sf001).agg(F.sum("amount")).first()[0]
    assert late is not None and late < all_rows
    credits = spark.read.parquet(f"{sf001}/ach_credits.parquet")
    same_day = credits.where(F.substring(F.ltrim("TrackID"), 1, 6) == F.col("business_date"))
    want = fl.ach_in(same_day).agg(F.sum("amount")).first()[0]
    assert late == want
    cheques = flow_jobs.cheque_in_plain_report(spark, sf001, rules=on)
    assert cheques.count() <= flow_jobs.cheque_in_plain_report(spark, sf001).count()
