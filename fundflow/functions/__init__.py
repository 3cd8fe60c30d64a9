"""Column expressions shared by every report.

All helpers build native Spark expressions (no Python UDFs), so they stay
inside whole-stage code generation.
"""

from fundflow.functions.text import (
    account_cut,
    contains_any,
    first_token,
    pad_code,
    prefix,
    strip,
    strip_right,
    strip_left,
)
from fundflow.functions.dates import day_to_date, date_to_day

__all__ = [
    "account_cut",
    "contains_any",
    "first_token",
    "pad_code",
    "prefix",
    "strip",
    "strip_left",
    "strip_right",
    "day_to_date",
    "date_to_day",
]
