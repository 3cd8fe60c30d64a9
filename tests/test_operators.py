"""Table operators and column functions on small made-up rows, including odd ones."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from fundflow.functions import account_cut, day_to_date, first_token, pad_code, prefix, strip
from fundflow.operators import clean
from fundflow.operators.aggregate import card_counts, control_total, count_amounts, preview
from fundflow.operators.lookups import (
    account_fanout,
    bank_directory,
    card_registry,
    with_account_fanout,
    with_bank_name,
    with_card,
    with_postings,
)
from fundflow.operators.topk import top_k_per_group
from fundflow.rules import INSTITUTION_TOKENS


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("  12345 ", "XX99000000000000123", "7"), ("\u00a0a\u00a0", "42", "12345"), (None, None, None)],
        "a string, iban string, code string")
    got = df.select(strip("a").alias("s"), account_cut("iban").alias("acct"), pad_code("code").alias("p"),
                    prefix("iban", 6).alias("pre")).collect()
    assert [tuple(r) for r in got] == [
        ("12345", "0000000000123", "0007", "XX9900"),
        ("\u00a0a\u00a0", "42", "2345", "42"),   # a no-break space is not stripped; long codes keep the tail
        (None, None, None, None),
    ]


def test_day_labels(spark):
    df = spark.createDataFrame([("260301",), ("260230",), ("2603",), (None,), ("260301\n",)], "d string")
    got = [r[0] for r in df.select(day_to_date("d")).collect()]
    assert str(got[0]) == "2026-03-01" and got[1:] == [None, None, None, None]


def test_first_token_in_order(spark):
    df = spark.createDataFrame([(f"x{INSTITUTION_TOKENS[3]}{INSTITUTION_TOKENS[1]}",), ("plain",), (None,)], "n string")
    assert [r[0] for r in df.select(first_token("n", INSTITUTION_TOKENS)).collect()] == [INSTITUTION_TOKENS[1], None, None]


def test_cleaning_steps(spark):
    df = spark.createDataFrame([(" A ", "7", None, "x"), ("B", "12345", "c", None)], "k string, b string, c string, t string")
    out = clean.trim_columns(df, ["k"], "both")
    out = clean.pad_column(out, "b")
    out = clean.fill_from(out, "c", "k", out="c2")
    out = clean.attribute(out, "pick", F.col("t").isNull(), "k", "b")
    out = clean.tag(out, source="paya", direction=None)
    rows = out.collect()
    assert [(r.k, r.b, r.c2, r.pick, r.source, r.direction) for r in rows] == [
        ("A", "0007", "A", "0007", "paya", None), ("B", "2345", "c", "B", "paya", None)]
    blank = spark.createDataFrame([("", "z"), (None, "y"), ("v", "w")], "c string, f string")
    assert [r.c for r in clean.fill_from(blank, "c", "f", blank_is_null=True).collect()] == ["z", "y", "v"]


def test_filters_drop_null_tests(spark):
    df = spark.createDataFrame([("a bank b", 1), ("plain", 2), (None, 3), ("CENB1", 4)], "n string, i int")
    kept = clean.screen_text(df, "n", exclude=["bank"], exclude_prefix=["CEN"]).collect()
    assert [r.i for r in kept] == [2]
    assert [r.i for r in clean.filter_rules(df, F.col("i") > 1, F.col("i").isin(2, 3)).collect()] == [2, 3]
    assert clean.dedupe(spark.createDataFrame([(1, None), (1, None)], "a int, b string")).count() == 1
    conformed = clean.conform(df, {"name": "n", "twice": F.col("i") * 2})
    assert conformed.columns == ["name", "twice"]


def test_lookups(spark):
    codes = spark.createDataFrame([("SATNA", "BIC_CODE", " B1 ", "First"), ("SATNA", "BIC_CODE", "B1", "Again"),
                                   ("satna", "BIC_CODE", "B2", "Case")], "TableName string, FieldName string, "
                                  "ValueCode string, Description string")
    assert sorted(tuple(r) for r in bank_directory(codes).collect()) == [("B1", "Again"), ("B1", "First")]
    msgs = spark.createDataFrame([("B1",), ("B2",)], "bic string")
    named = with_bank_name(msgs, codes, "bic").collect()
    assert sorted((r.bic, r.bank_name) for r in named) == [("B1", "Again"), ("B1", "First"), ("B2", None)]
    accounts = spark.createDataFrame([(" A1", "C1"), ("A1 ", "C2"), ("A2", None)], "ACNO string, CUSTNO string")
    assert {r.acno: r.owner_rows for r in account_fanout(accounts).collect()} == {"A1": 2, "A2": 1}
    pays = spark.createDataFrame([("A1",), ("A3",), (None,)], "acc string")
    assert sorted((r.acc, r.weight) for r in with_account_fanout(pays, accounts).collect()
                  if r.acc) == [("A1", 2), ("A3", 1)]


def test_postings_modes(spark):
    cheques = spark.createDataFrame([("d", " T1", Decimal(5)), ("d", "T2", Decimal(7))],
                                    "business_date string, OrderTrackNo string, Amount decimal(20,0)")
    posts = spark.createDataFrame([("d", "T1 ", " A", Decimal(2)), ("d", "T1", "A", Decimal(3)),
                                   ("e", "T1", "B", Decimal(9))],
                                  "business_date string, OptionInfo1 string, Acc string, TranAtmX decimal(20,0)")
    rows = with_postings(cheques, posts, "rows").collect()
    assert sorted((r.OrderTrackNo, r.acc, r.posted) for r in rows) == [
        (" T1", "A", Decimal(2)), (" T1", "A", Decimal(3)), ("T2", None, None)]
    assert sorted((r.OrderTrackNo, r.acc) for r in with_postings(cheques, posts, "accounts").collect()) == [
        (" T1", "A"), ("T2", None)]
    assert sorted((r.OrderTrackNo, r.acc, r.posted) for r in with_postings(cheques, posts, "sums").collect()) == [
        (" T1", "A", Decimal(5)), ("T2", None, None)]


def test_registry_counts_and_card_join(spark):
    schema = "CARDNO string, ACNO string, BRANCH string, CUSTNO string"
    debit = spark.createDataFrame([(" 1 ", "A", "7", "C"), ("1", "A", "9", "C")], schema)
    voucher = spark.createDataFrame([], schema)
    gift = spark.createDataFrame([("2", "G", "3", "junk")], schema)
    reg = card_registry(debit, voucher, gift)
    assert sorted(tuple(r) for r in reg.collect()) == [
        ("debit", "1", "A", "7", "C"), ("debit", "1", "A", "9", "C"), ("gift", "2", "G", "3", None)]
    assert {r.card_table: r.row_count for r in card_counts(debit, voucher, gift).collect()} == {
        "debit": 2, "voucher": 0, "gift": 1, "all": 3}
    txns = spark.createDataFrame([("1",), ("3",)], "pan string")
    assert with_card(txns, reg).count() == 3


def test_totals_preview_and_topk(spark):
    flow = spark.createDataFrame([("d1", "p", Decimal(3)), ("d1", None, None), ("d2", "q", Decimal(4))],
                                 "business_date string, party string, amount decimal(30,0)")
    assert control_total(flow).first()[0] == 7
    assert control_total(flow.where("amount IS NULL")).first()[0] is None
    assert tuple(count_amounts(flow).first()) == (3, 2)
    assert preview(flow, ["business_date", "party"]).first().party is None
    ranked = top_k_per_group(flow.na.fill(0, ["amount"]), ["business_date"], [F.col("amount").desc()], 1, "party",
                             spread=4).collect()
    assert sorted((r.business_date, r.amount) for r in ranked) == [("d1", Decimal(3)), ("d2", Decimal(4))]


def test_account_owner_join_adds_a_row_per_owner(spark):
    from fundflow.operators.lookups import with_account_owner

    accounts = spark.createDataFrame([(" A1", " C1"), ("A1", "C2"), ("A2", None)], "ACNO string, CUSTNO string")
    pays = spark.createDataFrame([("A1", 1), ("A3", 2)], "acc string, n int")
    got = sorted((r.acc, r.custno) for r in with_account_owner(pays, accounts).collect())
    assert got == [("A1", "C1"), ("A1", "C2"), ("A3", None)]


def test_rules_mode_picks_the_ledger(spark):
    from dataclasses import replace

    import golden
    from fundflow.plans.ledger import ledger
    from fundflow.rules import Rules

    t = golden.tables(spark)
    corrected = replace(golden.RULES, mode="corrected")
    directions = {r.direction for r in ledger(t, corrected).where("flow = 'ach_out'").collect()}
    assert directions == {"O"} and Rules().mode == "as_written"
