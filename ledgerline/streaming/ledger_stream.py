"""Streaming ledger jobs.

The source is a folder of Parquet files; new ledger rows arrive as new
files, possibly back-dated. Every job keeps its progress in a checkpoint
folder, so a stopped job resumes where it left off, and writes through
``foreachBatch`` sinks that are idempotent per batch id: a batch replayed
after a failure replaces its own output instead of adding to it.

- ``ingest_stream``: appends rows not yet ingested to the canonical table.
- ``running_ledger_stream``: keeps running balances within each day, and each day's
  totals. A batch works out anew only the days that it adds rows to. A back-dated
  row revises every later row through the totals, when the balances are read.
- ``monthly_pl_stream``: a stateful aggregation per booking month with no
  watermark, so late rows revise earlier months and none is dropped. The
  state holds one row per month.
- ``outstanding_advances_stream``: a stateful aggregation per payer of
  advances still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import ledger as L
from ledgerline.operators.running import RunningSum, running_sums, small_running_sums
from ledgerline.plans.balances import BOOKING_ORDER
from ledgerline.plans.common import with_amounts
from ledgerline.sinks import fs
from ledgerline.sources.ledger import canonical_columns
from ledgerline.sources.tables import SOURCE_LEDGER_SCHEMA

INGEST_COLUMNS = ["src_row", "date", "name", "session", "amount", "way", "substitution_paid"]
# Those that balances depend on.
BALANCE_COLUMNS = [c for c in INGEST_COLUMNS if c != "name"]


def ledger_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The source ledger folder read as a stream, with the declared schema."""
    reader = spark.readStream.schema(SOURCE_LEDGER_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _read_table(spark: SparkSession, path: str, exclude_batch: int | None = None) -> DataFrame | None:
    if not fs.exists(spark, path) or not fs.list_dirs(spark, path):
        return None
    df = spark.read.parquet(path)
    if exclude_batch is not None:
        df = df.where(F.col("batch") != F.lit(exclude_batch))
    return df


def append_new_rows(batch: DataFrame, batch_id: int, target: str, columns: list[str]) -> None:
    """Append dated rows of `batch` whose src_row the target lacks, as the batch's own folder.

    A replayed batch overwrites its folder, and rows already ingested by
    other batches are left out, so no src_row is stored twice.
    """
    spark = batch.sparkSession
    existing = _read_table(spark, target, exclude_batch=batch_id)
    rows = canonical_columns(batch.where(F.col("date").isNotNull())).select(*columns)
    if existing is not None:
        # They are read twice (for their row-number range, then to be written); keeping them
        # avoids reading the new files again. Lost blocks are recomputed from them.
        rows = rows.persist()
    try:
        # Dealt by row number first, rows are sorted once to find copies, and not in each task that reads them too.
        new = rows.repartition("src_row").dropDuplicates(["src_row"])
        if existing is not None:
            # Only stored rows within the batch's row-number range can repeat it; the
            # range filter reaches the Parquet scan and skips the other row groups.
            lo, hi = rows.agg(F.min("src_row"), F.max("src_row")).first()
            if lo is not None:
                stored = existing.where(F.col("src_row").between(lo, hi)).select("src_row")
                new = new.join(stored, "src_row", "left_anti")
        new.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")
    finally:
        rows.unpersist()


def read_ingested(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """The ingested table without its batch bookkeeping."""
    df = _read_table(spark, target)
    if df is None:
        return spark.createDataFrame([], canonical_columns(
            spark.createDataFrame([], SOURCE_LEDGER_SCHEMA)).select(*columns).schema)
    return df.select(*columns)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def ingest_stream(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True,
                  columns: list[str] = INGEST_COLUMNS):
    """Append newly entered source rows to the canonical table at `target`."""
    return _run(stream.writeStream.foreachBatch(
        lambda df, bid: append_new_rows(df, bid, target, columns)), checkpoint, available_now)


def revise_days(spark: SparkSession, store: str, batch_id: int) -> None:
    """Work out the balances within each day that batch `batch_id` added rows to.

    They are stored as the batch's own version of those days. The days' totals are
    written last and name the version to read, so a stop in between leaves the days as they were.
    """
    rows = _read_table(spark, f"{store}/rows").where(F.col("batch") <= batch_id)
    days = rows.where(F.col("batch") == batch_id).select("date").distinct()
    first, last = days.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return
    # The range filter reaches the Parquet scan; the days are bounded by the calendar.
    touched = with_amounts(rows.where(F.col("date").between(first, last)).join(F.broadcast(days), "date", "left_semi"))
    within = running_sums(touched.select("src_row", "date", "signed", "cash"), BOOKING_ORDER, [
        RunningSum("pl_day", F.col("signed"), (), ("date",)), RunningSum("cash_day", F.col("cash"), (), ("date",))])
    within.select("src_row", "date", "pl_day", "cash_day").write.mode("overwrite").parquet(f"{store}/days/batch={batch_id}")
    totals = touched.groupBy("date").agg(L.strict_sum("signed").alias("pl"), L.strict_sum("cash").alias("cash"))
    totals.write.mode("overwrite").parquet(f"{store}/totals/batch={batch_id}")


def running_ledger_stream(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Keep the rows at `store` and the balances within their days current; `running_ledger_view` reads them."""
    def add(batch: DataFrame, batch_id: int) -> None:
        append_new_rows(batch, batch_id, f"{store}/rows", BALANCE_COLUMNS)
        revise_days(batch.sparkSession, store, batch_id)

    return _run(stream.writeStream.foreachBatch(add), checkpoint, available_now)


def running_ledger_view(spark: SparkSession, store: str) -> DataFrame:
    """All-time running P&L and cash per stored row, back-dated rows included.

    Each row's balance within its day is added to the total of the days before, so
    reading neither sorts nor shuffles the rows.
    """
    totals, rows = _read_table(spark, f"{store}/totals"), _read_table(spark, f"{store}/days")
    if totals is None:
        return spark.createDataFrame([], "src_row BIGINT, pl_all BIGINT, cash_all BIGINT")
    latest = totals.groupBy("date").agg(F.max_by(F.struct("batch", "pl", "cash"), "batch").alias("_day")).select("date", "_day.*")
    through = small_running_sums(latest, ["date"], [RunningSum("pl_before", F.col("pl")), RunningSum("cash_before", F.col("cash"))])
    by_day = Window.orderBy("date")
    before = through.select("date", "batch", *[F.lag(c, 1, 0).over(by_day).alias(c) for c in ("pl_before", "cash_before")])
    # One row for each day, so the table is bounded by the calendar.
    return rows.join(F.broadcast(before), ["date", "batch"]).select(
        "src_row", (F.col("pl_before") + F.col("pl_day")).alias("pl_all"),
        (F.col("cash_before") + F.col("cash_day")).alias("cash_all"))


def _overwrite(df: DataFrame, batch_id: int, target: str) -> None:
    """Replace the whole small result table; a replayed batch writes the same rows."""
    df.write.mode("overwrite").parquet(target)


def monthly_pl_stream(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Monthly P&L totals that revise earlier months when back-dated rows arrive."""
    led = canonical_columns(stream.where(F.col("date").isNotNull()))
    signed = L.signed_amount("session", "amount")
    agg = led.groupBy(L.month_start("date").alias("yearmon")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(signed).alias("_sum"),
        F.count_if(signed.isNull()).alias("_nulls"))
    out = agg.select("yearmon", "rows",
                     F.when(F.col("_nulls") > 0, F.lit(None)).otherwise(F.col("_sum")).cast("bigint").alias("pl_mon"))
    return _run(out.writeStream.outputMode("complete").foreachBatch(lambda df, bid: _overwrite(df, bid, target)),
                checkpoint, available_now)


def outstanding_advances_stream(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Per payer, the count and total of advances not yet marked reimbursed."""
    led = canonical_columns(stream.where(F.col("date").isNotNull()))
    open_ = led.where(L.is_advance("way") & (F.col("substitution_paid") == F.lit(False)))
    agg = open_.groupBy("name").agg(F.count(F.lit(1)).alias("open_rows"), F.sum("amount").alias("_sum"),
                                    F.count_if(F.col("amount").isNull()).alias("_nulls"))
    out = agg.select("name", "open_rows",
                     F.when(F.col("_nulls") > 0, F.lit(None)).otherwise(F.col("_sum")).cast("bigint")
                     .alias("open_amount"))
    return _run(out.writeStream.outputMode("complete").foreachBatch(lambda df, bid: _overwrite(df, bid, target)),
                checkpoint, available_now)
