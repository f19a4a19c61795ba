"""Structured Streaming versions of the ledger and alert jobs."""
