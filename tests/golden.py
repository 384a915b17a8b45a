"""A fourteen-row ledger with hand-worked balances, and a builder for small ledgers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType([
    T.StructField("src_row", T.LongType(), False),
    T.StructField("date", T.DateType()),
    T.StructField("name", T.StringType()),
    T.StructField("session", T.StringType()),
    T.StructField("amount", T.LongType()),
    T.StructField("way", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("purpose", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("substitution_paid", T.BooleanType()),
])

D = dt.date
# (src_row, date, name, session, amount, way, flag)
GOLDEN = [
    (2, D(2022, 11, 1), "A", "Income", 210000, "bank", False),
    (3, D(2022, 11, 10), "A", "Expenditure", 20000, "立替", True),
    (4, D(2022, 11, 20), "B", "Expenditure", 10000, "bank", True),
    (5, D(2022, 12, 15), "B", "Income", 50000, "bank", False),
    (6, None, "A", "Expenditure", 999, "bank", False),
    (7, D(2023, 1, 10), "A", "Expenditure", 30000, "立替", True),
    (8, D(2023, 1, 10), "A", "Expenditure", 10000, "立替", True),
    (9, D(2023, 2, 5), "B", "Income", 5000, "bank", False),
    (10, D(2023, 2, 5), "A", "Expenditure", 15000, "card", False),
    (11, D(2022, 12, 20), "B", "Expenditure", 6000, "立替", False),
    (12, D(2023, 2, 20), "A", "Expenditure", 4000, "立替", False),
    (13, D(2023, 3, 3), "B", "Expenditure", 10000, "立替", False),
    (14, D(2023, 3, 25), "A", "Income", 20000, "bank", False),
    (15, D(2024, 2, 10), "B", "Expenditure", 40000, "立替", True),
]


def ledger_rows(spark, rows: list[dict]):
    """A canonical ledger from dicts; missing text columns are 'x'."""
    full = []
    for r in rows:
        d = {f.name: r.get(f.name, "x" if isinstance(f.dataType, T.StringType) else None)
             for f in LEDGER_SCHEMA.fields}
        full.append(tuple(d[f.name] for f in LEDGER_SCHEMA.fields))
    return spark.createDataFrame(full, LEDGER_SCHEMA)


def golden_ledger(spark, dated_only: bool = True):
    rows = [dict(src_row=s, date=d, name=n, session=ss, amount=a, way=w, substitution_paid=f)
            for s, d, n, ss, a, w, f in GOLDEN if d is not None or not dated_only]
    return ledger_rows(spark, rows)
