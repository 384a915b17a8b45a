"""Structured Streaming jobs over a ledger that grows by appended files."""
