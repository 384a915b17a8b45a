"""Column expressions shared by the ledger jobs."""
