"""When could the business first afford to repay each reimbursed advance?

For a reimbursed advance `a`, the answer is the month end of the earliest
direct row `f` dated on or after `a` whose track balance B(f) is strictly
above ``reserve - B(a)``, where B is the running signed amount within a row's
track (direct rows, reimbursed advances, unreimbursed advances). NULL if no
such row exists.

The balance rises and falls, so neither an ordinary as-of join nor a running
maximum answers it, and a theta join of advances against direct rows grows
with their product. Only the month of the first qualifying row matters, so
the operator reduces the direct rows to a calendar:

1. each day's peak balance (one row per date);
2. the highest peak from each day to the end of its month, in one array with an
   entry for each day of the ledger's span, where a row finds its own day by number;
3. each month's peak, gathered into one sorted array of at most twelve
   entries per year, evaluated once as a scalar subquery.

An advance is settled in its own month if the rest of that month peaks above
its threshold; otherwise in the first later month whose peak does. Both
arrays are bounded by the calendar, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import ledger as L


def _month_index(d):
    return F.year(d) * 12 + F.month(d) - 1


def with_settlement(tracks: DataFrame, balance: str = "cum_along_with_sub", reserve: int = 180_000,
                    flag: str = "substitution_paid", way: str = "way", funds: DataFrame | None = None) -> DataFrame:
    """Add `settled_at` to every row of `tracks`; NULL except on reimbursed advances.

    `tracks` holds every dated row with its track balance in column `balance`.
    Rows with a NULL way or flag take no part: they neither fund nor get a date.
    `funds`: the direct rows' `date` and balance, if `tracks` lacks those rows.
    """
    direct = tracks.where(L.is_direct(way)) if funds is None else funds
    dates = tracks.select("date") if funds is None else tracks.select("date").union(funds.select("date"))
    advance = L.is_advance(way) & F.col(flag)

    # 1. Peak balance per day of direct rows, for each day from the first to the last.
    peaks = direct.groupBy("date").agg(F.max(balance).alias("peak"))
    span = dates.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = (span.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("date"))
            .join(peaks, "date", "left"))
    # 2. Highest peak from each day to the end of its month, in order of days.
    rest = Window.partitionBy(_month_index(F.col("date"))).orderBy(F.col("date").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    calendar = (days.select("date", F.max("peak").over(rest).alias("peak"))
                .agg(F.sort_array(F.collect_list(F.struct("date", "peak")))["peak"].alias("peaks")).scalar())
    # 3. Month peaks as one sorted array, bounded by the calendar.
    months = (direct
              .groupBy(_month_index(F.col("date")).alias("mi"))
              .agg(F.max(balance).alias("peak"))
              .where(F.col("peak").isNotNull())
              .agg(F.sort_array(F.collect_list(F.struct("mi", "peak"))).alias("months"))
              .scalar())

    threshold = F.lit(reserve) - F.col(balance)
    own_mi = _month_index(F.col("date"))
    later = F.get(F.filter(F.col("_months"), lambda m: (m["mi"] > own_mi) & (m["peak"] > threshold)), 0)["mi"]
    own_peak = F.get(calendar, F.datediff("date", span.select("first").scalar()))
    settled_mi = F.when(own_peak > threshold, own_mi).otherwise(later)
    settled = F.last_day(F.make_date(F.floor(settled_mi / 12).cast("int"), (settled_mi % 12 + 1).cast("int"),
                                     F.lit(1)))
    # The array is bound to a column first: subqueries may not sit inside a lambda.
    out = tracks.withColumn("_months", months)
    return out.withColumn("settled_at", F.when(advance, settled).cast("date")).drop("_months")
