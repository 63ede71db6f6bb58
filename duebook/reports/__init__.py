"""Reports on the ledger.

Unless documented otherwise, reports exclude soft-deleted rows, invoices of deleted or missing
partners, and payments against excluded invoices.
"""
