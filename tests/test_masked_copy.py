"""Masked copies: replacements are one to one, and reports on the copy differ only in their parties."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from fundflow.functions import masking
from fundflow.functions.masking import masked_number, places, within_spaces
from fundflow.plans.ledger import LEDGER_TABLES, ledger
from fundflow.plans.masked_copy import masked_tables, write_masked_copy
from fundflow.plans.quality import institutional_payee_screen_job
from fundflow.rules import Rules
from fundflow.sources.tables import load_sources

# Made up for the test.
KEY = "a key for tests"


@pytest.mark.parametrize("digits", [1, 2, 3, 4])
def test_numbers_of_one_length_change_places(spark, digits):
    kept = ["07", "08", "123"]
    df = spark.range(10**digits).select(F.lpad(F.col("id").cast("string"), digits, "0").alias("v"))
    rows = df.select("v", masked_number(F.col("v"), KEY, places(spark, kept, KEY)).alias("m")).collect()
    assert {r.m for r in rows} == {r.v for r in rows}
    assert {r.v for r in rows if r.v == r.m} == {v for v in kept if len(v) == digits}


def test_odd_values(spark):
    values = [None, "", "  ", " 12 ", "12", "999999999999999999", "0000000000000", "1" * 19, "A-1", "-", "۱۲"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.m for r in df.select("v", within_spaces(F.col("v"), lambda t: masked_number(t, KEY, {})).alias("m")).collect()}
    assert (got[None], got[""], got["  "]) == (None, "", "  ")
    assert got[" 12 "] == f" {got['12']} "
    changed = [v for v in values if v and v.strip()]
    assert all(got[v] != v for v in changed) and len({got[v] for v in changed}) == len(changed)
    assert len(got["0000000000000"]) == 13 and len(got["999999999999999999"]) == 18


def test_each_different_number_is_replaced_once(monkeypatch):
    seen, replaced = [], masking._replaced
    monkeypatch.setattr(masking, "_replaced", lambda numbers, *rest: seen.extend(numbers.tolist()) or replaced(numbers, *rest))
    got = masking.masked_numbers(pa.array(["0012", None, "0013", "0012", "", "7"] * 50), KEY, {}).to_pylist()
    assert sorted(seen) == [7, 12, 13]
    assert got[:6] * 50 == got and got[0] == got[3] != got[2] and (got[1], got[4]) == (None, "")


def _values(df, columns):
    return {v.strip(" ") for r in df.select(*columns).collect() for v in r if v and v.strip(" ")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_of_the_copy_differs_only_in_parties(spark, folder, scratch_dir):
    root = os.path.join(os.path.dirname(data_dir("0.001")), folder)
    write_masked_copy(spark, root, f"{scratch_dir}/copy", KEY)
    copy = load_sources(spark, f"{scratch_dir}/copy", tables=LEDGER_TABLES)
    plain = load_sources(spark, root, tables=LEDGER_TABLES)

    columns = ["business_date", "flow", "source", "direction", "party", "bank", "branch", "amount"]
    before, after = (ledger(tables, corrected=True).select(columns).collect() for tables in (plain, copy))
    parties = spark.createDataFrame([(p, p, p) for p in {r.party for r in before}], "party string, CARDNO string, ACNO string")
    # a party is a card where it has 16 digits, else an account or a national ID
    new = {r.party: r.CARDNO if len((r.party or "").strip()) == 16 else r.ACNO
           for r in masked_tables({"parties": parties}, KEY)["parties"].collect()}
    assert len(set(new.values())) == len(new) > 100
    assert Counter(tuple(r) for r in after) == Counter((*r[:4], new[r.party], *r[5:]) for r in before)

    stay = {Rules().house_account, Rules().own_national_id}
    for name, columns in {"accounts": ["ACNO", "CUSTNO"], "card_txns": ["CardNo", "DestPan"], "cheques": ["BenefName", "BenefMeliCode"],
                          "ach_credits": ["SenderName", "Remark"], "debit_cards": ["CARDNO", "ACNO", "CUSTNO"]}.items():
        for column in columns:
            before, after = _values(plain[name], [column]), _values(copy[name], [column])
            assert len(before) == len(after)
            assert column in ("ACNO", "CardNo", "CARDNO", "DestPan", "CUSTNO", "BenefMeliCode") or not before & after
    assert stay & _values(plain["cheques"], ["BenefMeliCode"]) <= _values(copy["cheques"], ["BenefMeliCode"])


def test_other_reports_work_and_keys_matter(spark, sf001, scratch_dir):
    write_masked_copy(spark, sf001, f"{scratch_dir}/copy", KEY)
    tokens = [Counter(r.token for r in institutional_payee_screen_job(spark, root).collect()) for root in (sf001, f"{scratch_dir}/copy")]
    assert tokens[0] == tokens[1] and tokens[0]
    accounts = {"accounts": load_sources(spark, sf001, tables=["accounts"])["accounts"]}
    one, same, other = (_values(masked_tables(accounts, key)["accounts"], ["ACNO"]) for key in (KEY, KEY, "another key"))
    assert one == same and len(one & other) <= 1
    with pytest.raises(ValueError):
        masked_tables(accounts, "")
