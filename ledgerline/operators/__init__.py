"""DataFrame operators of the ledger jobs."""
