"""Offset receivables against payables for the same company.

``requests`` validates netting eligibility, ``sequencing`` computes the amounts when requests share
accounts, ``allocation`` allocates the amounts to invoices and builds the ledger rows, and
``companies`` finds netting opportunities without explicit requests.
"""
