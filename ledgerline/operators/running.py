"""Running sums over a total row order without a single-partition window.

A running sum over the whole ledger, ``sum(v) OVER (ORDER BY date, src_row
ROWS UNBOUNDED PRECEDING)``, is one task in Spark: every row lands in one
partition. This operator computes the same values as a parallel prefix sum:

1. Rows are range-partitioned in the full row order, sorted, and stored with the
   number of their range and with running sums that start anew in each range.
2. Each range's total is aggregated (map-side combined) into a small table, and an
   exclusive running sum over that table gives each range's offset, per partitioning
   and period of the sums.
3. The offsets are joined to the stored rows and added. The rows are thus shuffled and
   written once, whatever the number of sums, and reading the result needs no shuffle
   as long as the offsets are few enough to be broadcast.

A sum may also run in another order of the rows that differs only in its leading
columns, such as by cash date instead of booking date. It then starts anew for each of
their values within a range, and the offsets put those in their own order.

A running sum is NULL from its first NULL term on: besides the sum, the
operator carries a running count of NULL terms.

Every order column sorts NULLS LAST. The last order column must be unique
and integral (the source row number).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

# Offsets up to which they are broadcast.
FEW_OFFSETS = 200_000


@dataclass(frozen=True)
class Key:
    """One column of a row order; always NULLS LAST."""

    col: str
    desc: bool = False

    def sort(self, name: str | None = None) -> Column:
        c = F.col(name or self.col)
        return c.desc_nulls_last() if self.desc else c.asc_nulls_last()


@dataclass(frozen=True)
class RunningSum:
    """Output column `out` = running sum of `value` within `partition_by` and `period`.

    `period` holds what restarts the sum, such as the year or month of the date that
    leads the order. Both take columns or their names.

    `lead`: columns by which this sum orders the rows first, with NULL last; rows that agree
    in them follow the common order. The period must follow from them, and they should have
    few values, such as dates.
    """

    out: str
    value: Column
    partition_by: tuple[str | Column, ...] = field(default_factory=tuple)
    period: tuple[str | Column, ...] = field(default_factory=tuple)
    lead: tuple[str, ...] = field(default_factory=tuple)

    @property
    def group(self) -> list[Column]:
        return _columns(self.partition_by, self.period)

    @property
    def restarts(self) -> list[Column]:
        """What starts the sum anew within a range of rows."""
        return _columns(self.partition_by, self.lead or self.period)


def _columns(*parts: tuple[str | Column, ...]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for part in parts for c in part]


def _keys(order: Sequence[Key | str]) -> list[Key]:
    return [k if isinstance(k, Key) else Key(k) for k in order]


def in_ranges(df: DataFrame, order: Sequence[Key | str], ranges: int | None = None, **within: Column) -> DataFrame:
    """`df` stored in contiguous ranges of the row order, with the number of each row's range in `_range`.

    Spark chooses where ranges end and, without `ranges`, how many there are:
    ``spark.sql.shuffle.partitions`` at most. `within`: further columns, which see the rows of
    a range in their order.
    """
    keys = [k.sort() for k in _keys(order)]
    parts = df.repartitionByRange(ranges, *keys) if ranges else df.repartitionByRange(*keys)
    if within:
        parts = parts.sortWithinPartitions(*keys)
    return cut_lineage(parts.select("*", *[c.alias(name) for name, c in within.items()],
                                    F.spark_partition_id().alias("_range")))


def _group_codes(columns: list[pa.Array], rows: int) -> tuple[np.ndarray, list[tuple]]:
    """The number of each row's group, and the values of each group."""
    codes, values = np.zeros(rows, np.int64), [()]
    for column in columns:
        coded = column.dictionary_encode(null_encoding="encode")
        own = coded.dictionary.to_pylist()
        both, codes = np.unique(codes * len(own) + coded.indices.to_numpy(), return_inverse=True)
        values = [(*values[x // len(own)], own[x % len(own)]) for x in both.tolist()]
    return codes, values


def _sums_within(groups: list[tuple[int, ...]], of: list[int]) -> Callable[[Column], Column]:
    """A function of a struct of the sums' values and the grouping columns: each sum up to a row, over one task's rows.

    Sum i has the grouping `of[i]`, which lists the places of its columns. NULL follows a NULL term.
    """
    n = len(of)

    def sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ends: list[dict] = [{} for _ in of]
        for structs in batches:
            rows, batch, out = len(structs), structs.flatten(), []
            coded = [_group_codes([batch[n + c] for c in group], rows) for group in groups]
            sorts = [np.argsort(codes, kind="stable") for codes, _ in coded]
            for i, g in enumerate(of):
                (codes, values), order = coded[g], sorts[g]
                starts = np.searchsorted(codes[order], np.arange(len(values)))
                found = []
                for part, terms in enumerate((batch[i].fill_null(0), batch[i].is_null().cast(pa.int64()))):
                    terms = terms.to_numpy(zero_copy_only=False)[order]
                    through = np.cumsum(terms)
                    before = np.array([ends[i].get(v, (0, 0))[part] for v in values], np.int64)
                    through += (before - through[starts] + terms[starts])[codes[order]]
                    found.append(through)
                last = np.append(starts[1:], rows) - 1
                ends[i].update(zip(values, zip(*(x[last].tolist() for x in found))))
                total, nulls = np.empty((2, rows), np.int64)
                total[order], nulls[order] = found
                out.append(pa.array(total, mask=nulls > 0))
            yield pa.StructArray.from_arrays(out, [f"s{i}" for i in range(n)])

    return F.arrow_udf(sums, ", ".join(f"s{i} long" for i in range(n))).asNondeterministic()


def running_sums(df: DataFrame, order: Sequence[Key | str], sums: Sequence[RunningSum],
                 ranges: int | None = None) -> DataFrame:
    """Add each `RunningSum` of `sums` to `df`, all in the row order `order`.

    `df` is computed and stored at once, in `ranges` range partitions.

    Every row gets its own position (a ROWS frame): tied rows never share a
    total, because the last order column is unique.
    """
    keys = _keys(order)
    if len(keys) < 2:
        raise ValueError("order needs a leading column and a unique tie-breaker")
    # Sums of the same value that start anew at the same rows are one within a range.
    stored = {(str(s.value), *map(str, s.restarts)): s for s in sums}
    place = {key: i for i, key in enumerate(stored)}
    columns = {str(c): c for s in stored.values() for c in s.restarts}
    numbers = {name: i for i, name in enumerate(columns)}
    grouped = [tuple(numbers[str(c)] for c in s.restarts) for s in stored.values()]
    groups = list(dict.fromkeys(grouped))
    within = _sums_within(groups, [groups.index(g) for g in grouped])
    terms = [*[s.value.cast("bigint") for s in stored.values()], *columns.values()]
    rows = in_ranges(df, keys, ranges, _sums=within(F.struct(*[c.alias(f"c{i}") for i, c in enumerate(terms)])))

    out, found = rows, {}
    for lead in dict.fromkeys(s.lead for s in sums):
        out = _with_offsets(out, rows, lead, [(i, s) for i, s in enumerate(sums) if s.lead == lead])
    for i, s in enumerate(sums):
        own = place[(str(s.value), *map(str, s.restarts))]
        found[s.out] = F.col(f"_sums.s{own}") + F.col(f"_o{i}")
    return out.select(*df.columns, *[total.alias(name) for name, total in found.items()])


def _with_offsets(out: DataFrame, rows: DataFrame, lead: tuple[str, ...], sums: list[tuple[int, RunningSum]]) -> DataFrame:
    """`out` with what precedes each row's range in each of the numbered `sums`, whose order `lead` leads, as `_o` and its number."""
    columns = {str(c): c for _, s in sums for c in [*s.group, *_columns(lead)]}
    names = {name: f"_g{i}" for i, name in enumerate(columns)}
    # Totals of each range at the finest grain, from which each partitioning's own are rolled up.
    totals = cut_lineage(rows.groupBy("_range", *[c.alias(names[name]) for name, c in columns.items()]).agg(
        *[F.sum(F.coalesce(s.value.cast("bigint"), F.lit(0))).alias(f"_t{i}") for i, s in sums],
        *[F.count_if(s.value.isNull()).alias(f"_n{i}") for i, s in sums]))
    few = totals.count() <= FEW_OFFSETS
    ahead = [names[str(c)] for c in _columns(lead)]
    members: dict[tuple[str, ...], list[int]] = {}
    for i, s in sums:
        members.setdefault(tuple(str(c) for c in s.group), []).append(i)
    for group, own in members.items():
        within = [names[c] for c in group]
        before = (Window.partitionBy(*within).orderBy(*[F.col(c).asc_nulls_last() for c in ahead], "_range")
                  .rowsBetween(Window.unboundedPreceding, -1))
        both = list(dict.fromkeys([*within, *ahead]))
        offsets = (totals.groupBy("_range", *both).agg(*[F.sum(f"_{x}{i}").alias(f"_{x}{i}") for i in own for x in "tn"])
                   .select(F.col("_range").alias("_r"), *both,
                           *[F.when(F.coalesce(F.sum(f"_n{i}").over(before), F.lit(0)) == 0,
                                    F.coalesce(F.sum(f"_t{i}").over(before), F.lit(0))).alias(f"_o{i}") for i in own]))
        same = [F.col("_range") == F.col("_r"),
                *[c.eqNullSafe(F.col(names[name])) for name, c in columns.items() if names[name] in both]]
        out = out.join(F.broadcast(offsets) if few else offsets, same, "left").drop("_r", *both)
    return out


def small_running_sums(df: DataFrame, order: Sequence[Key | str], sums: Sequence[RunningSum]) -> DataFrame:
    """The same running sums as plain windows, for tables of a bounded size.

    Use it only on small aggregated tables, such as one row per month.
    """
    keys = _keys(order)
    row_order = [k.sort() for k in keys]
    out = df
    for s in sums:
        w = (Window.partitionBy(*s.group).orderBy(*row_order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        v = s.value.cast("bigint")
        out = out.withColumn(
            s.out,
            F.when(F.sum(v.isNull().cast("long")).over(w) > 0, F.lit(None))
            .otherwise(F.sum(v).over(w)).cast("bigint"))
    return out
