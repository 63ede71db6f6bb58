"""Core ledger operations as DataFrame transformations. None of them modifies the ledger."""
