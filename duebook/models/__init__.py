"""Models trained on ledger history, using the same row filters as the reports."""
