"""Lookups, registry counts, the source catalog and the daily snapshot check.

These jobs read the sources with their declared schemas; counts are global or
per-day aggregates computed on the executors, so no table passes through the
driver.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundflow.operators.aggregate import card_counts
from fundflow.operators.lookups import account_owner, bank_directory, card_registry
from fundflow.session import checkpoint_root
from fundflow.sources.schemas import CARD_TABLE_NAMES, DATED_TABLES, OPTIONAL_COLUMNS, SchemaMismatch
from fundflow.sources.tables import load_day, load_sources, read_table, register_views


def card_registry_report(spark: SparkSession, root: str) -> DataFrame:
    """One card lookup from the debit, voucher and gift registries with cleaned card numbers."""
    return card_registry(*load_sources(spark, root, tables=CARD_TABLE_NAMES).values())


def bank_directory_report(spark: SparkSession, root: str) -> DataFrame:
    """Settlement BIC to bank name, cut from the code list."""
    return bank_directory(read_table(spark, root, "code_list"))


def account_owner_report(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned account-to-customer lookup."""
    return account_owner(read_table(spark, root, "accounts"))


def card_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the three card registries and of their union."""
    return card_counts(*load_sources(spark, root, tables=CARD_TABLE_NAMES).values())


def file_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per (table_name, file, business_date), with the number of values of each declared column
    in the map ``filled``; undated tables have a NULL day."""
    parts = []
    for name, df in tables.items():
        day = F.col("business_date") if name in DATED_TABLES else F.lit(None).cast("string")
        values = [x for c in df.columns if c not in OPTIONAL_COLUMNS.get(name, ()) for x in (F.lit(c), F.count(F.col(c)))]
        parts.append(df.groupBy(F.input_file_name().alias("file"), day.alias("business_date")).agg(
            F.count(F.lit(1)).alias("row_count"), F.create_map(*values).alias("filled"))
            .select(F.lit(name).alias("table_name"), "file", "business_date", "row_count", "filled"))
    return reduce(DataFrame.unionByName, parts)


def check_every_file(counts: DataFrame) -> None:
    """Fail if a file lacks a declared column.

    Spark reads such a column as NULL.  So only files without any value in a column are looked at
    again, each by its own schema.
    """
    empty = (counts.select("table_name", "file", F.explode("filled").alias("column", "n"))
             .groupBy("table_name", "file", "column").agg(F.sum("n").alias("n")).where("n = 0")
             .groupBy("table_name", "file").agg(F.array_sort(F.collect_list("column")).alias("columns")))
    for row in empty.toLocalIterator():
        present = {c.lower() for c in counts.sparkSession.read.parquet(unquote(row["file"])).columns}
        missing = [c for c in row["columns"] if c.lower() not in present]
        if missing:
            raise SchemaMismatch(f"file {row['file']} of table {row['table_name']} lacks declared columns {missing}")


def source_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts per (table, business_date) for dated tables and per table for undated ones; fails if
    any file lacks a declared column.  Every table is read once."""
    counts = file_counts(tables)
    spark = counts.sparkSession
    checkpoint_root(spark)
    counts = counts.checkpoint()
    check_every_file(counts)
    # an undated table without rows is listed too
    undated = [(name, None, 0) for name in tables if name not in DATED_TABLES]
    listed = spark.createDataFrame(undated, "table_name string, business_date string, row_count long")
    return (counts.select("table_name", "business_date", "row_count").unionByName(listed)
            .groupBy("table_name", "business_date").agg(F.sum("row_count").alias("row_count")))


def source_catalog_report(spark: SparkSession, root: str) -> DataFrame:
    """Load all twelve sources with their declared schemas (failing on a missing declared column),
    register them and the union of the card registries as views, and count rows per table and day."""
    tables = load_sources(spark, root)
    register_views(tables)
    return source_catalog(tables)


def latest_day_snapshot(tables: dict[str, DataFrame], day: str) -> DataFrame:
    """One row per dated table: its row count on ``day`` (0 if none)."""
    parts = [
        tables[name].where(F.col("business_date") == day).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), F.lit(day).alias("business_date"), "row_count")
        for name in DATED_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def latest_day_snapshot_report(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The report day (given, else the latest day every dated table has) and that day's row counts.

    Loads and registers the snapshot of the daily run: that day's rows of each dated table (the day
    filter reaches the scan), and the registries and the code list in full.
    """
    day, tables = load_day(spark, root, day)
    register_views(tables)
    return latest_day_snapshot(tables, day)
