"""Aggregates of the reports: grouped sums, control totals, counts and previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

FLOW_AMOUNT = DecimalType(30, 0)
WIDE_AMOUNT = DecimalType(38, 0)

FLOW_COLUMNS = ("business_date", "flow", "source", "direction", "party", "bank", "branch", "amount")


def carried(df: DataFrame) -> list[str]:
    """The columns that a flow carries from its source to its result: the business day, and if the
    source has them the day of the payment and the reference of the source row."""
    return [c for c in ("business_date", "event_day", "source_ref") if c in df.columns]


def sum_by(df: DataFrame, keys: Sequence[str | Column], amount: str | Column, out: str = "amount") -> DataFrame:
    """Grouped sum; NULL keys form their own group; the sum ignores NULLs and is NULL when all are.

    Spark plans this as a partial aggregate before the shuffle and a final one
    after it, so a hot key is combined on the map side.  Rows with a ``source_ref``
    are to be traced and stay as they are.
    """
    a = F.col(amount) if isinstance(amount, str) else amount
    if "source_ref" in df.columns:
        return df.select(*keys, a.alias(out))
    return df.groupBy(*keys).agg(F.sum(a).alias(out))


def flow_result(df: DataFrame, flow: str, source: str, direction: str) -> DataFrame:
    """Label grouped rows (business_date, party, bank, branch, amount) with the flow schema."""
    return df.select(
        *carried(df),
        F.lit(flow).alias("flow"),
        F.lit(source).alias("source"),
        F.lit(direction).alias("direction"),
        F.col("party").cast("string").alias("party"),
        F.col("bank").cast("string").alias("bank"),
        F.col("branch").cast("string").alias("branch"),
        F.col("amount").cast(FLOW_AMOUNT).alias("amount"),
    )


def control_total(flow: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Grand total of a flow's amount (NULL when empty or all NULL), optionally per key."""
    agg = F.sum("amount").cast(WIDE_AMOUNT).alias("total_amount")
    return flow.groupBy(*by).agg(agg) if by else flow.agg(agg)


def count_amounts(flow: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Result rows and rows with a non-NULL amount, optionally per key."""
    aggs = [F.count(F.lit(1)).alias("result_rows"), F.count("amount").alias("amount_rows")]
    return flow.groupBy(*by).agg(*aggs) if by else flow.agg(*aggs)


def card_counts(debit: DataFrame, voucher: DataFrame, gift: DataFrame) -> DataFrame:
    """Row counts of the three card registries and of their union (card_table, row_count).

    Each count is a global aggregate (partial counts per task, one final row),
    so no registry row reaches the driver.  An empty table counts 0.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("card_table"), "row_count")
        for name, df in (("debit", debit), ("voucher", voucher), ("gift", gift))
    ]
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    total = counts.agg(F.sum("row_count").cast("bigint").alias("row_count")).select(
        F.lit("all").alias("card_table"), "row_count"
    )
    return counts.unionByName(total)


def preview(df: DataFrame, order: Sequence[str | Column], n: int = 1, by: Sequence[str] = ()) -> DataFrame:
    """The first ``n`` rows in a fixed order (ascending, NULLs first), per ``by`` group when given."""
    from pyspark.sql import Window

    cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    if not by:
        return df.orderBy(*cols).limit(n)
    w = Window.partitionBy(*by).orderBy(*cols)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
