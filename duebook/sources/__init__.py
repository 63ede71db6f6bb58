"""Readers and writers for files, published versions, outboxes and relational databases."""
