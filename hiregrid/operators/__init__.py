"""DataFrame -> DataFrame operators for landing, dedup, tagging and reports."""
