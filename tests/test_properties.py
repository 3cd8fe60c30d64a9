"""Properties of the flows: partitioning independence, disjoint reports, and agreement with the
reference SQL on randomly generated odd tables."""

from __future__ import annotations

from decimal import Decimal

import duckdb
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import rows_of_spark
from fundflow.plans import flows as fl
from fundflow.plans.ledger import LEDGER_TABLES, ledger
from fundflow.rules import CLEARED_TOKEN, CODED_TOKEN, INSTITUTION_TOKENS, Rules
from fundflow.sources import SCHEMAS, load_sources


def test_ledger_does_not_depend_on_partitioning(spark, sf001):
    tables = load_sources(spark, sf001, tables=LEDGER_TABLES)
    base = rows_of_spark(ledger(tables, Rules(), corrected=True))
    shuffled = {n: df.repartition(7, F.rand(seed=3)) for n, df in tables.items()}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        again = rows_of_spark(ledger(shuffled, Rules(), corrected=True))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert again == base


def test_plain_and_coded_cheques_split_the_cleared_incoming_rows(spark, sf001):
    """Every cleared incoming cheque row with a type counts in exactly one of the two reports."""
    cheques = load_sources(spark, sf001, tables=["cheques"])["cheques"]
    r = Rules()
    common = ((F.col("BenefBankCode") == r.own_bic) & F.col("ChqFinalStat").contains(r.cleared_token)
              & (F.col("BenefMeliCode") != r.own_national_id) & F.col("ChqType").isNotNull())
    want = cheques.where(common).agg(F.sum("Amount")).first()[0]
    plain = fl.cheque_in_plain(cheques).agg(F.sum("amount")).first()[0]
    coded = fl.cheque_in_coded(cheques).agg(F.sum("amount")).first()[0]
    assert plain + coded == want


def test_corrected_purchase_and_outflow_flows_share_no_process_17_row(spark, sf001):
    txns = load_sources(spark, sf001, tables=["card_txns"])["card_txns"]
    r = Rules()
    proc17 = F.left(F.trim("ProcessCode"), F.lit(2)) == "17"
    shared = txns.where(proc17 & fl.POS_OUT_CORRECTED.keep(r) & fl.SWITCH_OUT_CORRECTED.keep(r))
    assert shared.count() == 0


# ------------------------------------------------------------------ random odd tables

OWN = Rules()
_pad = st.sampled_from(["", " ", "  "])


def _text(values):
    return st.one_of(st.none(), st.tuples(_pad, st.sampled_from(values), _pad).map(lambda t: "".join(t)))


_money = st.one_of(st.none(), st.integers(-50, 500).map(Decimal))
_day = st.sampled_from(["260301", "260302"])
_status = st.one_of(st.none(), st.sampled_from([CLEARED_TOKEN + "x", "x", "y" + CLEARED_TOKEN, "returned"]))
_type = st.one_of(st.none(), st.sampled_from(["plain", "a" + CODED_TOKEN, CODED_TOKEN]))
_name = st.one_of(st.none(), st.sampled_from(["payee", "x" + INSTITUTION_TOKENS[0], INSTITUTION_TOKENS[2] + "y"]))

cheque_rows = st.lists(st.tuples(
    _text(["T1", "T2", "T3"]), _day, st.sampled_from(["260301", None]), _text(["Bank A", "Bank B"]),
    st.one_of(st.none(), st.sampled_from(["201", "0201", "31", "7"])),
    st.one_of(st.none(), st.sampled_from([OWN.own_bic, " " + OWN.own_bic, "BNK1"])),
    st.one_of(st.none(), st.sampled_from(["7", "12345", "07"])), _text(["XX990000000000001", "42"]),
    st.one_of(st.none(), st.sampled_from(["N1", OWN.own_national_id])), _name, _type, _status, st.none(), _money,
), max_size=12)
posting_rows = st.lists(st.tuples(_text(["T1", "T2", "T4"]), _day, _text(["A1", "A2", ""]), _money,
                                  st.integers(1, 9), st.none()), max_size=8)
account_rows = st.lists(st.tuples(_text(["A1", "A2"]), st.one_of(st.none(), st.sampled_from(["C1", "C2"])),
                                  st.none(), st.none(), st.none()), max_size=4)


def _load(spark, con, name, rows):
    schema = SCHEMAS[name]
    types = {"decimal": "DECIMAL(20,0)", "long": "BIGINT", "timestamp": "TIMESTAMP"}
    cols = ", ".join(f"{f.name} {types.get(f.dataType.typeName(), 'VARCHAR')}" for f in schema.fields)
    con.execute(f"CREATE OR REPLACE TABLE {name} ({cols})")
    if rows:
        con.executemany(f"INSERT INTO {name} VALUES ({', '.join('?' for _ in schema.fields)})", rows)
    return spark.createDataFrame(rows, schema)


_pan = st.one_of(st.none(), st.tuples(_pad, st.sampled_from(["9901000000000001", "9901000000000002",
                                                            "5550010000000003", "9901000000000009"]), _pad)
                 .map(lambda t: "".join(t)))
txn_rows = st.lists(st.tuples(
    st.integers(1, 30), _day, st.just(None), _pan, st.one_of(st.none(), st.sampled_from(["5550020000000001", " ", ""])),
    _text(["7", "07", "310"]), st.sampled_from(["Q1", "Q2"]), _text(["000000", "170000", "460000", "470000",
                                                                       "190000", "010000"]),
    _text(["14", "59", "5", "05", "2"]), _text(["Lo", "si", "sa", "LO"]), _text(["S", "F"]), _money,
    st.none(), st.none()), max_size=14)
card_rows = st.lists(st.tuples(_text(["9901000000000001", "9901000000000002", "5550010000000003"]),
                               st.sampled_from(["A1", "A2"]), st.sampled_from(["7", "007", None]),
                               st.one_of(st.none(), st.sampled_from(["C1", " ", ""])), st.none(), st.none()),
                     max_size=4)


_acct = _text(["XX990000000000001", "0000000000001", "0900000000017", "XX990900000000017", "42", ""])
credit_rows = st.lists(st.tuples(_text(["260301a"]), _day, _acct, st.one_of(st.none(), st.sampled_from(["066", "066 "])),
                                 st.none(), st.none(), _money, st.none()), max_size=10)
debit_rows = st.lists(st.tuples(_text(["260301"]), _day, st.just("p"), _acct,
                                st.one_of(st.none(), st.sampled_from(["066", "66"])), st.none(), st.none(), _money),
                      max_size=10)
settle_rows = st.lists(st.tuples(st.just("s"), _day, _acct, st.one_of(st.none(), st.sampled_from(["P1", "P2"])),
                                 st.none(), _money), max_size=10)
_bic = st.one_of(st.none(), st.tuples(_pad, st.sampled_from([OWN.own_bic, "CENBZZHQXXX", "CENCZZHQXXX", "BK1",
                                                             "BK2"]), _pad).map(lambda t: "".join(t)))
message_rows = st.lists(st.tuples(
    st.just("m"), _day, st.just(None), _bic, _acct, st.none(), _bic, _acct, _acct,
    st.one_of(st.none(), st.sampled_from(["c", "i", "I"])), _money), max_size=10)
code_rows = st.lists(st.tuples(st.sampled_from(["SATNA", "OTHER"]), st.sampled_from(["BIC_CODE", "X"]),
                               _text(["BK1", "BK2", "CENBZZHQXXX"]), st.sampled_from(["name1", "name2"])),
                     max_size=5)
