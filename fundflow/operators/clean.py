"""Cleaning, projection and filtering steps applied to whole tables.

Each step is a DataFrame -> DataFrame function made of native expressions, so
consecutive steps collapse into one projection and stay in generated code.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.functions import account_cut, contains_any, pad_code, prefix, strip, strip_left, strip_right

_TRIMS = {"both": strip, "left": strip_left, "right": strip_right}


def conform(df: DataFrame, mapping: Mapping[str, Column | str]) -> DataFrame:
    """Select rail-specific columns under shared names: ``{new_name: column or expression}``."""
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in mapping.items()])


def tag(df: DataFrame, **labels: str | None) -> DataFrame:
    """Add constant string columns (``None`` gives a typed NULL string column)."""
    return df.withColumns({k: F.lit(v).cast("string") for k, v in labels.items()})


def filter_rules(df: DataFrame, *predicates: Column) -> DataFrame:
    """Keep rows passing every predicate; a predicate that is NULL drops the row (SQL semantics)."""
    out = df
    for p in predicates:
        out = out.where(p)
    return out


def screen_text(
    df: DataFrame,
    col: str | Column,
    require: Sequence[str] = (),
    exclude: Sequence[str] = (),
    exclude_prefix: Sequence[str] = (),
) -> DataFrame:
    """Keep rows by exact code-point substrings: each ``require`` token must occur,
    no ``exclude`` token may occur and the value may not start with an ``exclude_prefix``.
    NULL values fail every test."""
    c = F.col(col) if isinstance(col, str) else col
    preds = [c.contains(t) for t in require]
    if exclude:
        preds.append(~contains_any(c, exclude))
    preds += [~c.startswith(p) for p in exclude_prefix]
    return filter_rules(df, *preds)


def trim_columns(df: DataFrame, cols: Sequence[str], side: str = "both") -> DataFrame:
    """Strip ASCII spaces from the named columns on the ``left``, ``right`` or ``both`` sides."""
    fn = _TRIMS[side]
    return df.withColumns({c: fn(c) for c in cols})


def account_from_iban(df: DataFrame, col: str, width: int = 13, out: str | None = None) -> DataFrame:
    """Keep the trailing ``width`` characters of an IBAN column (shorter values unchanged)."""
    return df.withColumn(out or col, account_cut(col, width))


def pad_column(df: DataFrame, col: str, width: int = 4, out: str | None = None) -> DataFrame:
    """Zero-pad a code column, keeping the last ``width`` characters of longer values."""
    return df.withColumn(out or col, pad_code(col, width))


def code_prefix(df: DataFrame, col: str, n: int, out: str | None = None) -> DataFrame:
    """The first ``n`` characters of a code: card BIN (6), process class (2), transfer day (6)."""
    return df.withColumn(out or col, prefix(col, n))


def fill_from(df: DataFrame, col: str, fallback: str | Column, blank_is_null: bool = False,
              out: str | None = None) -> DataFrame:
    """Fall back to another column when the value is NULL (or, optionally, empty)."""
    value = F.nullif(F.col(col), F.lit("")) if blank_is_null else F.col(col)
    fb = F.col(fallback) if isinstance(fallback, str) else fallback
    return df.withColumn(out or col, F.coalesce(value, fb))


def attribute(df: DataFrame, name: str, cond: Column, then: Column | str, otherwise: Column | str) -> DataFrame:
    """Pick a value from one of two columns by a test on a third."""
    t = F.col(then) if isinstance(then, str) else then
    o = F.col(otherwise) if isinstance(otherwise, str) else otherwise
    return df.withColumn(name, F.when(cond, t).otherwise(o))


def dedupe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows over ``cols`` (all columns when None); NULL equals NULL."""
    return (df.select(*cols) if cols else df).distinct()
