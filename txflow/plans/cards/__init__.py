"""Card transactions: message ingestion, ledger maintenance and ledger reports."""
