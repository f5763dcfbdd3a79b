"""Input file reports: sizes, previews and load audits."""
