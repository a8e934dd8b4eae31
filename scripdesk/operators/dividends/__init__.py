"""Dividends: matching payments to ledgers, updating the ledgers, and auditing both."""
