"""Readers for the ledger, the bank balance readings and the correction log."""
