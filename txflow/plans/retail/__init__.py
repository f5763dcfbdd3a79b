"""Retail purchases: CSV ingestion, monthly metrics and customer reports."""
