"""Counts, sums and balances over message logs with upsert and delete semantics."""

__version__ = "0.2.0"
