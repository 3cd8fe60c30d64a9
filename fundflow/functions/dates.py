"""Day labels.

Snapshot days are ``yyMMdd`` strings in the 21st century.  They stay strings in
every result; these helpers convert only where calendar arithmetic is needed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_to_date(c: Column | str) -> Column:
    """``yyMMdd`` label to a DATE (year 20yy); NULL for anything that is not six digits."""
    col = F.col(c) if isinstance(c, str) else c
    six_digits = col.rlike("^[0-9]{6}\\z")
    return F.when(six_digits, F.try_to_date(F.concat(F.lit("20"), col), "yyyyMMdd"))


def date_to_day(c: Column | str) -> Column:
    """DATE to its ``yyMMdd`` label."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "yyMMdd")
