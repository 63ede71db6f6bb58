"""Jobs that modify stored tables.

Each job writes to a draft version. Run one with ``store.apply(job, *inputs)``, which
publishes its writes atomically.
"""
