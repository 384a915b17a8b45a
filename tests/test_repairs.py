"""Unknown values, repeated runs and growing sources."""

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
import pytest
from ledgerline.plans import balances, streams


@pytest.fixture
def books(small, tmp_path):
    """A copy of the smallest tables that a test may change."""
    for name in ("ledger_entries", "correction_log", "bank_snapshots"):
        shutil.copyfile(os.path.join(small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def entries(books):
    return pq.read_table(os.path.join(books, "ledger_entries.parquet"))


def advance(src_row, name, amount, **more):
    return dict(dict(src_row=src_row, date=dt.date(2023, 1, src_row), session="Expenditure", way="立替", name=name,
                     amount=amount, substitution_paid=False), **more)


def test_published_ledger_has_only_current_years(spark, books):
    first = balances.running_ledger(spark, books)
    years = {r["year"] for r in first.select("year").distinct().collect()}
    table = entries(books)
    kept = [d is None or d.year != 2020 for d in table["date"].to_pylist()]
    pq.write_table(table.filter(kept), os.path.join(books, "ledger_entries.parquet"))
    spark.catalog.clearCache()
    again = balances.running_ledger(spark, books)
    assert {r["year"] for r in again.select("year").distinct().collect()} == years - {"2020"}
    assert again.count() == sum(k and d is not None for k, d in zip(kept, table["date"].to_pylist()))


@pytest.mark.parametrize("as_folder", [False, True])
def test_streams_take_rows_added_to_the_table(spark, books, as_folder):
    path, table = os.path.join(books, "ledger_entries.parquet"), entries(books)
    half = table.num_rows // 2
    if as_folder:
        os.remove(path)
        os.mkdir(path)
        pq.write_table(table.slice(0, half), os.path.join(path, "part-0.parquet"))
    else:
        pq.write_table(table.slice(0, half), path)

    def dated(part):
        return part.num_rows - part["date"].null_count

    assert streams.incremental_ledger_ingest(spark, books).count() == dated(table.slice(0, half))
    if as_folder:
        pq.write_table(table.slice(half), os.path.join(path, "part-1.parquet"))
    else:
        pq.write_table(table, path)
    spark.catalog.clearCache()
    for _ in range(2):
        rows = streams.incremental_ledger_ingest(spark, books)
        assert rows.count() == rows.select("src_row").distinct().count() == dated(table)
