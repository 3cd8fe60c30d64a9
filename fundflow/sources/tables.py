"""Readers for the source tables, the daily snapshot and the session catalog.

Two directory layouts are supported:

* ``flat``  — ``<root>/<table>.parquet`` or ``<root>/<table>/`` holding every
  day, with a ``business_date`` column (plain or a ``business_date=`` partition
  directory, so a day filter prunes partitions);
* ``dated`` — ``<root>/<day>/<table>/``, one directory per snapshot day; the
  day is taken from the path.

The session setting ``spark.fundflow.layout`` names the layout for every job
that is given none; without it the layout is ``flat``.

Every table is read with its declared schema (``schemas.SCHEMAS``): the reader
first checks the file schema, fails on a missing declared column, then reads
only declared columns with declared types.  Column pruning and the day filter
reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fundflow.sources.schemas import DATED_TABLES, OPTIONAL_COLUMNS, SCHEMAS, UNDATED_TABLES, SchemaMismatch


def _probe(spark: SparkSession, paths: Sequence[str]) -> tuple[str, DataFrame]:
    last_error: Exception | None = None
    for path in paths:
        try:
            return path, spark.read.parquet(path)
        except AnalysisException as err:  # path missing: try the next spelling
            last_error = err
    raise FileNotFoundError(f"none of {list(paths)} can be read: {last_error}")


def _depth(table: DataFrame, day: str, name: str) -> int:
    """How many parts the paths of the table's files have from the day on."""
    file = table.inputFiles()[0]
    return file[file.index(f"/{day}/{name}"):].count("/")


def _path_day(depth: int) -> Column:
    """The day in the path of a row's file.  Cutting at a known depth costs a row far less than matching its path."""
    return F.substring_index(F.substring_index("_metadata.file_path", "/", -depth), "/", 1)


def _declared_read(
    spark: SparkSession, paths: Sequence[str], probe: DataFrame, name: str, day: Column | None = None
) -> DataFrame:
    """The table with its declared columns; with ``day`` also that, as ``copy_day``."""
    declared: StructType = SCHEMAS[name]
    found = {f.name.lower(): f for f in probe.schema.fields}
    optional = set(OPTIONAL_COLUMNS.get(name, ())) | (set() if day is None else {"business_date"})
    missing = [f.name for f in declared.fields if f.name.lower() not in found and f.name not in optional]
    if missing:
        raise SchemaMismatch(f"table {name} at {paths[0]} lacks declared columns {missing}")
    # Read with the declared types where the files agree (a partition column is
    # always read as declared so '010203' keeps its leading zero); cast the rest.
    read_fields, casts = [], []
    for f in declared.fields:
        src = found.get(f.name.lower())
        if src is None:
            casts.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        same = src.dataType == f.dataType or (f.name == "business_date" and f.dataType == StringType())
        read_fields.append(f if same else src)
        casts.append(F.col(src.name).cast(f.dataType).alias(f.name) if not same else F.col(f.name))
    if all(f == found.get(f.name.lower()) for f in read_fields):
        # the files already carry every declared column with its declared type
        # (a partition column inferred as a number would differ): no second read
        df = probe
    else:
        df = spark.read.schema(StructType(read_fields)).parquet(*paths)
    return df.select(*casts, *([] if day is None else [day.alias("copy_day")]))


def _layout(spark: SparkSession, layout: str | None) -> str:
    return layout or spark.conf.get("spark.fundflow.layout", "flat")


def delivered_days(spark: SparkSession, root: str, name: str, layout: str | None = None) -> DataFrame:
    """(business_date): the days for which table ``name`` has rows.

    In the dated layout they come from the folder names: no column is read.
    """
    if _layout(spark, layout) == "flat":
        return read_table(spark, root, name, layout="flat").select("business_date").distinct()
    files = spark.read.parquet(f"{root.rstrip('/')}/*/{{{name},{name}.parquet}}").select("_metadata.file_path").distinct()
    day = F.regexp_extract("file_path", f"/([^/]+)/{name}(\\.parquet)?(/|$)", 1)
    return files.select(day.alias("business_date")).distinct()


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    days: str | Iterable[str] | None = None,
    layout: str | None = None,
    daily_copies: bool = False,
) -> DataFrame:
    """Read one source table with its declared schema.

    ``days`` keeps only those business days of a dated table (pushed down to
    the scan); undated tables ignore it.  ``layout`` is ``"flat"`` or ``"dated"``.
    Without days, the dated layout gives every day of a dated table and the
    latest copy of an undated one.  With ``daily_copies`` it gives the undated
    table's copy of every day, told apart by ``copy_day``.
    """
    if name not in SCHEMAS:
        raise KeyError(f"unknown table {name}")
    root = root.rstrip("/")
    day_list = [days] if isinstance(days, str) else (list(days) if days is not None else None)
    layout = _layout(spark, layout)
    if layout == "dated":
        if day_list is None:
            day_list = sorted(r["business_date"] for r in delivered_days(spark, root, name, layout).collect())
            day_list = day_list if name in DATED_TABLES or daily_copies else day_list[-1:]
        if not day_list:
            raise ValueError(f"no day of table {name} to read under {root}")
        with ThreadPoolExecutor(max_workers=min(8, len(day_list))) as pool:
            probes = list(pool.map(lambda day: _probe(spark, [f"{root}/{day}/{name}", f"{root}/{day}/{name}.parquet"]), day_list))
        # days whose files have the same columns are read together, so a plan does not grow with the days
        alike: dict[tuple[str, int], list[int]] = {}
        for i, (day, (_, probe)) in enumerate(zip(day_list, probes, strict=True)):
            alike.setdefault((probe.schema.json(), _depth(probe, day, name) if len(day_list) > 1 else 0), []).append(i)
        frames = []
        for (_, depth), group in alike.items():
            paths, probe = [probes[i][0] for i in group], probes[group[0]][1]
            day = F.lit(day_list[group[0]])
            if len(group) > 1:
                day = _path_day(depth)
                probe = spark.read.schema(probe.schema).parquet(*paths)
            df = _declared_read(spark, paths, probe, name, day)
            if name in DATED_TABLES:
                df = df.withColumn("business_date", F.col("copy_day"))
            frames.append(df if name in UNDATED_TABLES and daily_copies else df.drop("copy_day"))
        return reduce(DataFrame.unionByName, frames)
    if layout != "flat":
        raise ValueError(f"unknown layout {layout}")
    path, probe = _probe(spark, [f"{root}/{name}.parquet", f"{root}/{name}"])
    df = _declared_read(spark, [path], probe, name)
    if day_list is not None and name in DATED_TABLES:
        df = df.where(F.col("business_date").isin(day_list))
    return df


def load_sources(
    spark: SparkSession,
    root: str,
    days: str | Iterable[str] | None = None,
    tables: Sequence[str] | None = None,
    layout: str | None = None,
    daily_copies: bool = False,
) -> dict[str, DataFrame]:
    """All (or the named) source tables; dated ones restricted to ``days`` when given.

    Registries and the code list are delivered with each day in the dated layout.  Given is the copy
    of the last day, or with ``daily_copies`` that of every day, as the flow reports need it.
    """
    wanted = tables or (*DATED_TABLES, *UNDATED_TABLES)
    day_list = [days] if isinstance(days, str) else (list(days) if days is not None else None)
    layout = _layout(spark, layout)

    def one(name: str) -> DataFrame:
        if layout == "dated" and name in UNDATED_TABLES and day_list and not daily_copies:
            return read_table(spark, root, name, day_list[-1:], layout)
        return read_table(spark, root, name, day_list, layout, daily_copies)

    # resolving a table lists its files and reads a footer on the driver; do them side by side
    with ThreadPoolExecutor(max_workers=min(8, len(wanted))) as pool:
        frames = list(pool.map(one, wanted))
    return dict(zip(wanted, frames))


def latest_complete_day(spark: SparkSession, root: str, layout: str | None = None) -> str | None:
    """The greatest business day present in every dated table (None when there is none)."""
    day_sets = None
    for name in DATED_TABLES:
        days = delivered_days(spark, root, name, layout)
        day_sets = days if day_sets is None else day_sets.intersect(days)
    row = day_sets.agg(F.max("business_date").alias("d")).first()
    return row["d"] if row else None


def load_day(
    spark: SparkSession,
    root: str,
    day: str | None = None,
    control_table: str | None = None,
    layout: str | None = None,
) -> tuple[str, dict[str, DataFrame]]:
    """The report day and that day's snapshot of every source.

    The day is, in order of precedence: ``day``; the first column of the
    one-row ``control_table`` (a Parquet path); the latest day that every dated
    table has.  Registries and the code list are read in full.
    """
    if day is None and control_table is not None:
        rows = spark.read.parquet(control_table).limit(2).collect()
        if len(rows) != 1:
            raise ValueError(f"control table {control_table} must hold exactly one row, found {len(rows)}")
        day = str(rows[0][0])
    if day is None:
        day = latest_complete_day(spark, root, layout)
    if day is None:
        raise ValueError(f"no business day is present in every dated table under {root}")
    return day, load_sources(spark, root, [day], layout=layout)


def register_views(tables: dict[str, DataFrame], partitions: dict[str, int] | None = None) -> list[str]:
    """Register each table as a temp view; optionally spread a view over N partitions.

    The union of the three card registries is registered as ``cards``.
    Returns the registered view names.
    """
    from fundflow.operators.lookups import card_registry

    names = []
    for name, df in tables.items():
        n = (partitions or {}).get(name)
        (df.repartition(n) if n else df).createOrReplaceTempView(name)
        names.append(name)
    if all(t in tables for t in ("debit_cards", "voucher_cards", "gift_cards")):
        cards = card_registry(tables["debit_cards"], tables["voucher_cards"], tables["gift_cards"])
        n = (partitions or {}).get("cards")
        (cards.repartition(n) if n else cards).createOrReplaceTempView("cards")
        names.append("cards")
    return names
