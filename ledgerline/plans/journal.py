"""The one-sided ledger as a double-entry journal that an accountant can take over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import ledger as L
from ledgerline.plans.settlement import SETTLED_BASE_SQL, SETTLEMENT_COLUMNS, settled_ledger_of
from ledgerline.session import job_folder
from ledgerline.settings import DEFAULT_RESERVE
from ledgerline.sources.ledger import ledger_from_source, load_source

# A row is posted only if all of these are known.
NEEDED = {"date": "date", "pl": "side", "amount": "amount", "pl_payment_way": "payment way"}


def unposted_rows_of(source: DataFrame) -> DataFrame:
    """Source rows that can't be posted, with what they lack in `missing`."""
    lacks = F.concat_ws(", ", *[F.when(F.col(c).isNull(), F.lit(label)) for c, label in NEEDED.items()])
    return source.withColumn("missing", lacks).where(F.col("missing") != "")


def double_entry_journal_of(source: DataFrame, reserve: int = DEFAULT_RESERVE) -> DataFrame:
    """Two lines for each row that can be posted, and two more for each advance paid back.

    A debit is positive and a credit negative, so each entry sums to 0. An advance is owed
    to its payer until the bank pays it back, on the inferred settlement date, which
    is NULL if the balance never covers it.
    """
    ledger = ledger_from_source(source.dropna(subset=list(NEEDED)))
    rows = settled_ledger_of(ledger.select(*SETTLEMENT_COLUMNS, "name", "category"), reserve)
    advance = L.is_advance("way")

    def line(entry: str, kind: Column | str, account: Column, day: str, amount: Column) -> Column:
        kind = F.lit(kind) if isinstance(kind, str) else kind
        return F.struct(F.lit(entry).alias("entry"), kind.alias("account_type"), account.alias("account"),
                        F.col(day).alias("date"), amount.alias("amount"))

    signed = F.col("signed")
    booking = F.array(
        line("booking", "category", F.col("category"), "date", -signed),
        line("booking", F.when(advance, "payer").otherwise("way"), F.when(advance, F.col("name")).otherwise(F.col("way")),
             "date", signed))
    repayment = F.array(line("repayment", "payer", F.col("name"), "settled_at", -signed),
                        line("repayment", "way", F.lit("bank"), "settled_at", signed))
    lines = F.when(advance & F.col("substitution_paid"), F.concat(booking, repayment)).otherwise(booking)
    return rows.select("src_row", F.inline(lines))


def double_entry_journal(spark: SparkSession, root: str) -> DataFrame:
    """The journal of the whole ledger; rows that can't be posted are set aside in the job's folder."""
    source = load_source(spark, root)
    unposted_rows_of(source).write.mode("overwrite").parquet(f"{job_folder(spark, 'journal', root)}/unposted")
    return double_entry_journal_of(source)


DOUBLE_ENTRY_JOURNAL_SQL = SETTLED_BASE_SQL.replace("WHERE date IS NOT NULL", """WHERE date IS NOT NULL AND pl IS NOT NULL
    AND amount IS NOT NULL AND pl_payment_way IS NOT NULL""") + """
SELECT src_row, 'booking' AS entry, 'category' AS account_type, category AS account, date, -signed AS amount FROM ledger
UNION ALL
SELECT src_row, 'booking', CASE WHEN way = '立替' THEN 'payer' ELSE 'way' END, CASE WHEN way = '立替' THEN name ELSE way END,
  date, signed FROM ledger UNION ALL
SELECT s.src_row, 'repayment', 'payer', l.name, s.settled_at, -l.signed FROM settled s JOIN ledger l USING (src_row) UNION ALL
SELECT s.src_row, 'repayment', 'way', 'bank', s.settled_at, l.signed FROM settled s JOIN ledger l USING (src_row)
"""
