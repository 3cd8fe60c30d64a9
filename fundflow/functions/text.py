"""String cleaning for identifiers and codes.

Identifiers arrive space-padded and keep meaningful leading zeros, so they are
always strings.  Only the ASCII space is stripped: Spark's ``trim`` family
removes exactly U+0020, which is the rule the reports are defined with.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """ASCII spaces removed at both ends; NULL stays NULL."""
    return F.trim(_col(c))


def strip_right(c: Column | str) -> Column:
    """Trailing ASCII spaces removed."""
    return F.rtrim(_col(c))


def strip_left(c: Column | str) -> Column:
    """Leading ASCII spaces removed."""
    return F.ltrim(_col(c))


def account_cut(c: Column | str, width: int = 13) -> Column:
    """The last ``width`` characters (an IBAN's account part); shorter input is kept whole."""
    return F.right(_col(c), F.lit(width))


def pad_code(c: Column | str, width: int = 4) -> Column:
    """Zero-pad a code to ``width``; longer input keeps its *last* characters; NULL stays NULL.

    This is ``right('0000' || c, 4)``, not ``lpad``: ``lpad`` would keep the
    first characters of a long code.
    """
    return F.right(F.concat(F.lit("0" * width), _col(c)), F.lit(width))


def prefix(c: Column | str, n: int) -> Column:
    """The first ``n`` characters (card BIN, process class, transfer day)."""
    return F.left(_col(c), F.lit(n))


def contains_any(c: Column | str, tokens: Sequence[str]) -> Column:
    """True when any token occurs in the value, by exact code points; NULL for NULL input."""
    col = _col(c)
    expr = None
    for token in tokens:
        test = col.contains(token)
        expr = test if expr is None else (expr | test)
    return expr if expr is not None else F.lit(False)


def first_token(c: Column | str, tokens: Sequence[str]) -> Column:
    """The first token, in the given order, that occurs in the value; NULL if none."""
    col = _col(c)
    expr = None
    for token in tokens:
        expr = (F.when if expr is None else expr.when)(col.contains(token), F.lit(token))
    return expr if expr is not None else F.lit(None).cast("string")
