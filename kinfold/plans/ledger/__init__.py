"""Ledger processing for both shops: a common schema, data quality checks, returns and per-account metrics."""
