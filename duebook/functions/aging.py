"""Column expressions for an invoice's days past due and aging bucket."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, greatest, lit, when

# Aging buckets and their inclusive upper bounds, in days past due.
SETTLED = "Paid"
BUCKET_LIMITS = {"Current": 0, "1-30 Days": 30, "31-60 Days": 60, "61-90 Days": 90}
OLDEST_BUCKET = "90+ Days"
OPEN_BUCKETS = (*BUCKET_LIMITS, OLDEST_BUCKET)


def days_past_due(as_of: Column | date) -> Column:
    """Return calendar days from ``due_date`` to ``as_of``; negative before the due date."""
    return datediff(lit(as_of), "due_date")


def overdue_days(as_of: Column | date) -> Column:
    """Return days past due, or 0 if the invoice is not yet due or has no ``remaining_amount``."""
    days_late = greatest(days_past_due(as_of), lit(0))
    return when(col("remaining_amount") > 0, days_late).otherwise(0)


def aging_bucket(as_of: Column | date) -> Column:
    """Return the aging bucket on ``as_of``, based on ``remaining_amount`` and ``due_date``."""
    days_late = days_past_due(as_of)
    bucket = when(col("remaining_amount") <= 0, SETTLED)
    for label, limit in BUCKET_LIMITS.items():
        bucket = bucket.when(days_late <= limit, label)
    return bucket.otherwise(OLDEST_BUCKET)
