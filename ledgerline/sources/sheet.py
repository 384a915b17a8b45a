"""The ledger as exported from a spreadsheet: CSV with named columns and no row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.running import RunningSum, small_running_sums
from ledgerline.session import cut_lineage

# Header in the sheet, canonical name and type.
SHEET_COLUMNS = [
    ("date", "date", "date"),
    ("name", "name", "string"),
    ("pl", "session", "string"),
    ("amount", "amount", "bigint"),
    ("pl-payment-way", "way", "string"),
    ("pl-category", "category", "string"),
    ("pl-detail", "details", "string"),
    ("target", "target", "string"),
    ("pl-purpose", "purpose", "string"),
    ("ex-type", "type", "string"),
    ("substitution-paied", "substitution_paid", "boolean"),
]
# The first record stands below the header.
FIRST_ROW = 2


def read_exported_sheet(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """The dated records of an exported sheet, with each record's row in the sheet as `src_row`.

    Columns are found by their headers, so their order and further columns do not
    matter. `path` is a file, or a folder of part files that follow each other by name and
    each have the header. Records are numbered before undated ones are dropped.
    Empty cells are NULL. A cell that is no valid date, number or flag stops the job.

    Cells may hold line breaks, so each file is read by one task: export a large
    sheet in parts. With `line_end`, the text that ends each record, line breaks in
    cells stay as they are; without it, they all become line feeds.
    """
    options = {"lineSep": line_end} if line_end else {}
    cells = spark.read.options(header=True, multiLine=True, escape='"', **options).csv(path)
    values = [F.nullif(F.col(f"`{header}`"), F.lit("")).cast(kind).alias(name) for header, name, kind in SHEET_COLUMNS]
    records = cut_lineage(cells.select(F.col("_metadata.file_path").alias("_file"),
                                       F.monotonically_increasing_id().alias("_at"), *values))
    files = records.groupBy("_file").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_records"))
    files = small_running_sums(files, ["_file"], [RunningSum("_through", F.col("_records"))])
    place = F.col("_through") - F.col("_records") + F.col("_at") - F.col("_first") + FIRST_ROW
    # One row per file is few enough to broadcast, so records stay where they are.
    return (records.where(F.col("date").isNotNull()).join(F.broadcast(files), "_file")
            .select(place.alias("src_row"), *[name for _, name, _ in SHEET_COLUMNS]))
