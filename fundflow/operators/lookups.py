"""Lookup tables and the joins that enrich payments with them.

All joins are left outer equi-joins on cleaned keys with SQL semantics: a
duplicated lookup key multiplies the matching payment rows, exactly as the
reports define.  No join is forced to broadcast: Spark broadcasts a side
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (and
adaptive execution re-checks at run time), and otherwise shuffles both sides,
so a lookup that grows with the bank stays safe.

A lookup may hold one copy for each day, told apart by ``copy_day`` (see
``sources.tables``).  A payment then meets only the copy of its own business day, so
a day's reports do not depend on the other days of a run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.functions import strip

CARD_TABLES = ("debit", "voucher", "gift")


def _copy_day(lookup: DataFrame) -> list[str]:
    return ["copy_day"] if "copy_day" in lookup.columns else []


def same_day_copy(on: Column, payments: DataFrame, lookup: DataFrame) -> Column:
    """The join condition ``on``, for the lookup's copy of the payment's business day if it has several."""
    return on & (payments["business_date"] == lookup["copy_day"]) if _copy_day(lookup) else on


def card_registry(debit: DataFrame, voucher: DataFrame, gift: DataFrame) -> DataFrame:
    """One card lookup from the three registries, duplicates kept.

    Columns: card_table, cardno (ASCII-trimmed CARDNO), acno, branch, custno as
    stored; custno is NULL for every gift card.  Columns are matched by name.
    """
    def part(df: DataFrame, kind: str) -> DataFrame:
        custno = F.lit(None).cast("string") if kind == "gift" else F.col("CUSTNO")
        return df.select(
            *_copy_day(df),
            F.lit(kind).alias("card_table"),
            strip("CARDNO").alias("cardno"),
            F.col("ACNO").alias("acno"),
            F.col("BRANCH").alias("branch"),
            custno.alias("custno"),
        )

    return part(debit, "debit").unionByName(part(voucher, "voucher")).unionByName(part(gift, "gift"))


def bank_directory(codes: DataFrame) -> DataFrame:
    """Settlement BIC to bank name, cut from the code list (duplicates kept)."""
    return codes.where((F.col("TableName") == "SATNA") & (F.col("FieldName") == "BIC_CODE")).select(
        *_copy_day(codes), strip("ValueCode").alias("bic"), F.col("Description").alias("bank_name")
    )


def account_owner(accounts: DataFrame) -> DataFrame:
    """Cleaned account-to-customer lookup, one row per accounts row."""
    return accounts.select(*_copy_day(accounts), strip("ACNO").alias("acno"), strip("CUSTNO").alias("custno"))


def with_account_owner(df: DataFrame, accounts: DataFrame, acc_col: str = "acc") -> DataFrame:
    """Add ``custno``, the owner of the trimmed account in ``acc_col``; every owner row adds a row
    (a joint account appears once per owner) and an unknown account keeps one row with NULL."""
    owners = account_owner(accounts).withColumnRenamed("acno", "_owner_acno")
    on = same_day_copy(df[acc_col] == owners["_owner_acno"], df, owners)
    return df.join(owners, on, "left").drop("_owner_acno", "copy_day")


def account_fanout(accounts: DataFrame) -> DataFrame:
    """Number of owner rows per cleaned account number: (acno, owner_rows).

    Joining a payment to the accounts table adds one row per owner row; joining
    to this unique-key table and weighting the amount by ``owner_rows`` gives
    the same sums without materialising the fan-out.
    """
    return account_owner(accounts).groupBy(*_copy_day(accounts), "acno").agg(F.count(F.lit(1)).alias("owner_rows"))


def with_account_fanout(df: DataFrame, accounts: DataFrame, acc_col: str = "acc") -> DataFrame:
    """Add ``weight`` = number of accounts rows whose trimmed ACNO equals ``acc_col`` (1 when none)."""
    fan = account_fanout(accounts)
    joined = df.join(fan, same_day_copy(df[acc_col] == fan["acno"], df, fan), "left")
    return joined.withColumn("weight", F.coalesce(F.col("owner_rows"), F.lit(1))).drop("acno", "owner_rows", "copy_day")


def with_bank_name(df: DataFrame, codes: DataFrame, bic_col: str, out: str = "bank_name") -> DataFrame:
    """Look a BIC column up in the bank directory; unmatched rows keep a NULL name."""
    directory = bank_directory(codes).withColumnRenamed("bic", "_dir_bic").withColumnRenamed("bank_name", out)
    on = same_day_copy(df[bic_col] == directory["_dir_bic"], df, directory)
    return df.join(directory, on, "left").drop("_dir_bic", "copy_day")


def with_card(df: DataFrame, registry: DataFrame, pan_col: str = "pan") -> DataFrame:
    """Add the card's registry fields (card_table, acno, branch, custno); each match adds a row."""
    reg = registry.withColumnRenamed("branch", "card_branch")
    return df.join(reg, same_day_copy(df[pan_col] == reg["cardno"], df, reg), "left").drop("cardno", "copy_day")


def with_postings(cheques: DataFrame, postings: DataFrame, mode: str = "rows") -> DataFrame:
    """Join cheques to the same day's postings on the trimmed tracking number.

    Adds ``acc`` (trimmed debited account) and, except in ``accounts`` mode,
    ``posted``.  An unposted cheque keeps one row with NULLs.  Modes:

    * ``rows``     — one row per (cheque row, posting row);
    * ``accounts`` — each distinct (cheque row, acc) pair once;
    * ``sums``     — one row per (cheque row, acc) with ``posted`` summed over
      its postings: the same per-account sums as ``rows`` with the postings
      pre-aggregated before the join, so repeated deliveries do not fan out.
    """
    p = postings.select(
        F.col("business_date").alias("_p_day"),
        strip("OptionInfo1").alias("_p_track"),
        strip("Acc").alias("acc"),
        F.col("TranAtmX").alias("posted"),
    )
    if mode == "accounts":
        p = p.drop("posted").distinct()
        cheques = cheques.distinct()
    elif mode == "sums":
        p = p.groupBy("_p_day", "_p_track", "acc").agg(F.sum("posted").alias("posted"))
    elif mode != "rows":
        raise ValueError(f"unknown mode {mode}")
    cond = (cheques["business_date"] == p["_p_day"]) & (strip(cheques["OrderTrackNo"]) == p["_p_track"])
    return cheques.join(p, cond, "left").drop("_p_day", "_p_track")
