"""Taxi trips: file ingestion, storage, reports, sketches and models."""
