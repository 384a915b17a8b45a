"""Column expressions for the ledger's business rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Labels are compared exactly: case, white space and Unicode
code points all count, so 'expenditure' is a different side than
'Expenditure' and '立替 ' is not an advance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.settings import ADVANCE_WAY, EXPENSE_SESSION


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_advance(way: str | Column = "way") -> Column:
    """True for advances; NULL when the way is NULL."""
    return _c(way) == F.lit(ADVANCE_WAY)


def is_direct(way: str | Column = "way") -> Column:
    """True for rows that move cash at once: a known way other than an advance."""
    w = _c(way)
    return w.isNotNull() & (w != F.lit(ADVANCE_WAY))


def signed_amount(session: str | Column = "session", amount: str | Column = "amount") -> Column:
    """Expenditure is negative, any other known side positive, a NULL side NULL."""
    s, a = _c(session), _c(amount)
    return F.when(s == F.lit(EXPENSE_SESSION), -a).when(s.isNotNull(), a)


def cash_effect(way: str | Column = "way", flag: str | Column = "substitution_paid",
                signed: str | Column = "signed") -> Column:
    """Signed amount for direct rows and reimbursed advances, else 0."""
    sg = _c(signed)
    return F.when(is_direct(way), sg).when(_c(flag), sg).otherwise(F.lit(0).cast("bigint"))


def normalized_flag(way: str | Column = "way", flag: str | Column = "substitution_paid") -> Column:
    """Direct rows are never 'reimbursed'; advances and NULL ways keep their flag."""
    return F.when(is_direct(way), F.lit(False)).otherwise(_c(flag))


def year_text(d: str | Column = "date") -> Column:
    """Four-digit calendar year as text."""
    return F.date_format(_c(d), "yyyy")


def month_start(d: str | Column = "date") -> Column:
    """First day of the month."""
    return F.trunc(_c(d), "month")


def month_label(d: str | Column = "date") -> Column:
    """Month as English text, such as 'Jan 2023'."""
    return F.date_format(_c(d), "MMM yyyy")


def na_text(x: str | Column) -> Column:
    """Text of a value, with a missing value printed as 'NA'."""
    return F.coalesce(_c(x).cast("string"), F.lit("NA"))


def series_label(*parts: str | Column, sep: str = " ") -> Column:
    """Join label parts, printing a missing part as 'NA'."""
    return F.concat_ws(sep, *[na_text(p) for p in parts])


def track_kind(way: str | Column = "way") -> Column:
    """'sub' for advances, 'others' for any other way, NULL for a NULL way."""
    w = _c(way)
    return F.when(w == F.lit(ADVANCE_WAY), F.lit("sub")).when(w.isNotNull(), F.lit("others"))


def paid_track(flag: str | Column = "substitution_paid") -> Column:
    """'paid' for a true flag, 'others' for false, NULL for NULL."""
    f = _c(flag)
    return F.when(f, F.lit("paid")).when(~f, F.lit("others"))


def cash_status(way: str | Column = "way", flag: str | Column = "substitution_paid") -> Column:
    """'paid' for direct rows and rows flagged reimbursed, else 'unpaid'."""
    return F.when(is_direct(way), F.lit("paid")).when(_c(flag), F.lit("paid")).otherwise(F.lit("unpaid"))


def strict_sum(value: str | Column, where: Column | None = None) -> Column:
    """Aggregate sum that is NULL if any term is NULL and 0 when there are no terms.

    `where` restricts the terms; rows outside it neither add nor make the sum NULL.
    """
    v = _c(value)
    if where is None:
        nulls = F.count_if(v.isNull())
        total = F.sum(v)
    else:
        nulls = F.count_if(where & v.isNull())
        total = F.sum(F.when(where, v))
    return F.when(nulls > 0, F.lit(None)).otherwise(F.coalesce(total, F.lit(0))).cast("bigint")
