"""Ingestion operators for email, emailed CSV exports and spreadsheets."""
