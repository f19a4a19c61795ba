"""Ledger fold, partition clocks, windows and alerts."""
