"""Structured Streaming versions of the ledger jobs, for continuously arriving files.

No watermarks are used: invoice numbers must stay unique indefinitely, and late-arriving payments
must always be counted.
"""
