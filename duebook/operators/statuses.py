"""Find stored invoice statuses that are out of sync with payments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duebook.functions.dates import timestamp_ntz_lit
from duebook.functions.money import derive_payment_status
from duebook.ledger import Ledger
from duebook.operators.balances import invoice_balances, filter_active_partners


def correct_stale_statuses(ledger: Ledger, now: datetime) -> DataFrame:
    """Return stale invoices with a corrected ``status``, new ``updated_at`` and ``old_status``.

    Deleted invoices and invoices of deleted partners are excluded.
    """
    expected_status = derive_payment_status(col("paid_amount"), col("total_amount"))
    corrected = (
        invoice_balances(ledger)
        .withColumns(
            {
                "old_status": col("status"),
                "status": expected_status,
                "updated_at": timestamp_ntz_lit(now),
            }
        )
        .where("status != old_status")
    )
    return filter_active_partners(corrected, ledger)
