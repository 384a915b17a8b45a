"""ledgerline: ledger analytics on Spark.

Running profit-and-loss and cash balances, bank reconciliation of out-of-pocket
advances, inference of reimbursement dates, publication by year and dated
snapshots, and an audit log of flag corrections, all written as Spark
DataFrame plans that scale with the ledger.
"""

__all__ = ["settings"]
