"""A copy of all source tables without the persons in them, for developers and for tests.

Card numbers, accounts, customer numbers, national IDs and names are replaced, each by the same
value wherever it occurs.  So the tables still join, and every report runs on the copy; only the
parties in it have other names.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.functions import prefix, strip
from fundflow.functions.masking import masked_number, masked_text, places, within_spaces
from fundflow.plans.ledger import LEDGER_TABLES, ledger
from fundflow.rules import Rules
from fundflow.session import run_folder
from fundflow.sources.tables import load_sources

CARDS = ("CardNo", "DestPan", "CARDNO")
ACCOUNTS = ("RecAccNo", "SenderIban", "SenderAccNo", "ReceiverIban", "BenefSheba", "Acc", "OrderOfCommentAcno",
            "BeneficiaryCommentAcno", "BeneficiaryCommentShaba", "IBAN", "ACNO")
PERSON_NUMBERS = ("CUSTNO", "BenefMeliCode")
# A remark is free text and may name anyone.
TEXTS = ("SenderName", "BenefName", "OrderOfName", "Remark")
BIN_LENGTH = 6
ACCOUNT_LENGTH = 13


def masked_tables(tables: dict[str, DataFrame], key: str, rules: Rules = Rules()) -> dict[str, DataFrame]:
    """``tables`` with every person, card and account replaced, as the secret ``key`` determines.

    NULLs, blanks and outer spaces stay, and so do the first six characters of a card number, what
    precedes the account in an IBAN (its check digits no longer fit), the house account and the
    bank's own national ID.  A name or remark that names an institution keeps that word, since reports
    look for it.  Misspelt names are no longer alike.  Accounts and person numbers with other characters
    than digits get 13 characters of a digest.

    Whoever has the key can find the persons again.  It is part of the query plans: keep Spark's event
    logs as secret, or hide it there with ``spark.sql.redaction.string.regex``.
    """
    if not key:
        raise ValueError("masking needs a secret key")
    spark = next(iter(tables.values())).sparkSession
    kept = places(spark, sorted({rules.house_account, rules.own_national_id}), key)

    return {name: _masked(df, key, kept, rules) for name, df in tables.items()}


def _masked(df: DataFrame, key: str, kept: dict[str, int], rules: Rules) -> DataFrame:
    texts = {c: within_spaces(F.col(c), lambda t: masked_text(t, key, rules.institution_tokens)) for c in df.columns if c in TEXTS}
    numbers = [c for c in df.columns if c in CARDS + ACCOUNTS + PERSON_NUMBERS]
    if not numbers:
        return df.withColumns(texts)

    def before(column: str, text: Column) -> Column:
        """What stays in front of the number."""
        if column in CARDS:
            return prefix(text, BIN_LENGTH)
        return F.left(text, F.length(text) - ACCOUNT_LENGTH) if column in ACCOUNTS else F.lit("")

    rows = df.withColumns({f"_masked_{c}": masked_number(F.substr(strip(c), F.length(before(c, strip(c))) + 1), key, kept) for c in numbers})
    new = {c: within_spaces(F.col(c), lambda t, c=c: F.concat(before(c, t), F.col(f"_masked_{c}"))) for c in numbers}
    return rows.withColumns(texts | new).select(df.columns)


def write_masked_copy(spark: SparkSession, root: str, out: str, key: str, rules: Rules | None = None) -> None:
    """Write the masked copy of all twelve tables, each as Parquet under ``<out>/<table>``.

    No rows are shuffled.  Columns without a declared type are left out.
    """
    tables = masked_tables(load_sources(spark, root, tables=LEDGER_TABLES), key, rules or Rules.from_conf(spark))
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda name: tables[name].write.parquet(f"{out.rstrip('/')}/{name}"), tables))


def ledger_of_masked_copy(spark: SparkSession, root: str, key: str, rules: Rules | None = None) -> DataFrame:
    """The corrected ledger of a masked copy, written to a fresh folder under the session's checkpoint directory."""
    out = run_folder(spark, "masked_copy")
    write_masked_copy(spark, root, out, key, rules)
    return ledger(load_sources(spark, out, tables=LEDGER_TABLES, layout="flat"), rules or Rules.from_conf(spark), corrected=True)
