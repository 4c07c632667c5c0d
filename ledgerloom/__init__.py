"""Ledgerloom: PySpark pipelines that turn bank ledger feeds into validated tables and reports."""

__version__ = "0.1.0"
