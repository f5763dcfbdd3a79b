"""Batch and streaming readers for Parquet tables, folders of text files and topics."""
