"""A bounded, repeatable sample of a table, for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, rows: int, having: Column | None = None) -> DataFrame:
    """The `rows` rows of `df` with the smallest hashes of all their columns; all of them if there are no more.

    Only rows that meet `having` count. The choice depends on the rows' values alone,
    so a repeated task or run gets the same rows. Repeated or missing keys don't
    change the sample's size, and of equal rows only as many are taken as there is
    room for.
    """
    mark, having = F.xxhash64(*df.columns), F.lit(True) if having is None else having
    least = df.where(having).select(mark.alias("mark")).orderBy("mark").limit(rows)
    marks = sorted(least.agg(F.collect_list("mark")).first()[0])
    if len(marks) < rows:
        return df.where(having)
    last = marks[-1]  # compared first, so that a slow condition is met by few rows
    return df.where(mark < last).where(having).union(
        df.where(mark == last).where(having).limit(marks.count(last)))
