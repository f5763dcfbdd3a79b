"""Batch jobs and reports, one package per domain.

In each package, jobs take input and output paths, reports are DataFrame transformations, and
``queries`` runs both against a data directory of Parquet tables.
"""
