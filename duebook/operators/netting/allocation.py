"""Allocate offsets to invoices in FIFO order and derive the resulting payments and statuses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    expr,
    format_string,
    lit,
    substring,
    when,
)

from duebook.functions.dates import timestamp_ntz_lit
from duebook.ledger import Ledger
from duebook.operators.balances import (
    invoice_balances,
    filter_active_partners,
    open_items,
)
from duebook.operators.identifiers import with_new_ids
from duebook.operators.netting.requests import NettingPlan, explode_accounts
from duebook.operators.quality import with_audit_timestamps
from duebook.plans.frames import conform_to_schema, union_by_name
from duebook.plans.joins import lookup_join
from duebook.plans.matching import match_in_order
from duebook.plans.scratch import materialize
from duebook.plans.windows import with_window_measures, row_number, running_sum
from duebook.schema import (
    ACCOUNT_KEY,
    INVOICE,
    MONEY,
    MONEY_TOTAL,
    NETTING,
    PAID,
    PARTIALLY_PAID,
    SIDES,
)

# Invoices are settled in order of invoice date, not due date.
FIFO_ORDER = ["invoice_date", "invoice_id"]

# Format and maximum length of the reference shared by an offset's payments; payment number prefix.
_REFERENCE_FORMAT = "NETTING-%s-%s-%s"
_REFERENCE_WIDTH = 100
_NUMBER_FORMAT = "PAY-%s-NET-%s-"

_STATUS_AFTER_SQL = f"IF(remaining_after = 0, '{PAID}', '{PARTIALLY_PAID}')"


def build_settlement_queue(ledger: Ledger) -> DataFrame:
    """Rank each partner's open invoices in FIFO order, with the total of preceding balances."""
    items = open_items(ledger).select(*ACCOUNT_KEY, *FIFO_ORDER, "remaining_amount")
    remaining = col("remaining_amount")
    queue = with_window_measures(
        materialize(filter_active_partners(items, ledger)),
        ACCOUNT_KEY,
        FIFO_ORDER,
        queue_no=row_number(),
        amount_through=running_sum(remaining),
    )
    return conform_to_schema(
        queue.withColumn("amount_ahead", col("amount_through") - remaining),
        "side string, partner_id bigint, invoice_id bigint, invoice_date date, queue_no bigint, "
        f"remaining_amount {MONEY}, amount_ahead {MONEY_TOTAL}",
    )


def allocate(plan: NettingPlan, sides: Sequence[str] = SIDES) -> DataFrame:
    """Allocate offsets to invoices, returning ``amount_paid`` and ``remaining_after`` per pair."""
    offsets = plan.offsets.select(
        explode_accounts(),
        lit(True).alias("is_source"),
        col("request_id").alias("item_id"),
        col("netted_amount").alias("amount"),
    )
    invoices = plan.items.selectExpr(
        *ACCOUNT_KEY,
        "false AS is_source",
        "invoice_id AS item_id",
        "remaining_amount AS amount",
        "invoice_date",
    )
    queues = union_by_name([offsets, invoices]).where(col("side").isin(*sides))
    allocations = match_in_order(
        queues, ACCOUNT_KEY, ["invoice_date", "item_id"], plan.most_steps
    )
    return allocations.selectExpr(
        "side",
        "source_id AS request_id",
        "target_id AS invoice_id",
        f"CAST(amount AS {MONEY}) AS amount_paid",
        f"CAST(target_left AS {MONEY}) AS remaining_after",
        f"{_STATUS_AFTER_SQL} AS new_status",
    ).join(plan.offsets, "request_id")


def build_netting_payments(
    ledger: Ledger, plan: NettingPlan, now: datetime
) -> DataFrame:
    """Convert the plan's allocations to ledger payments, assigning new ids in request order.

    The payment number ends in the payment id, so it stays unique when an invoice is netted
    repeatedly, within or across runs. The id is hex-encoded so that the longest number still fits.
    """
    date_str = date_format("payment_date", "yyyyMMdd")
    reference = format_string(
        _REFERENCE_FORMAT, "customer_code", "supplier_code", date_str
    )
    payment_number = format_string(
        _NUMBER_FORMAT + "P%X", "side", "invoice_id", "payment_id"
    )
    order_by = ["request_id", "invoice_id"]
    payments = with_new_ids(
        allocate(plan), ledger.payments, "payment_id", order_by, plan.most_steps
    )
    return with_audit_timestamps(payments, now).withColumns(
        {
            "payment_number": payment_number,
            "payment_method": lit(NETTING),
            "reference_number": substring(reference, 1, _REFERENCE_WIDTH),
            "is_deleted": lit(False),
        }
    )


def get_netted_statuses(allocations: DataFrame) -> DataFrame:
    """Return each netted invoice's remaining amount and status after its last allocation."""
    return (
        allocations.groupBy(*INVOICE)
        .agg(F.min("remaining_after").alias("remaining_after"))
        .withColumn("new_status", expr(_STATUS_AFTER_SQL))
    )


def with_statuses(invoices: DataFrame, statuses: DataFrame, now: datetime) -> DataFrame:
    """Return all ``invoices``, updating ``status`` and ``updated_at`` on those that were netted.

    ``statuses`` comes from :func:`get_netted_statuses`. Both inputs must be limited to the same side.
    """
    was_netted = col("new_status").isNotNull()
    return invoices.join(statuses, "invoice_id", "left").withColumns(
        {
            "status": coalesce("new_status", "status"),
            "updated_at": when(was_netted, timestamp_ntz_lit(now)).otherwise(
                col("updated_at")
            ),
        }
    )


def compare_invoice_balances(
    before: Ledger, after: Ledger, accounts: DataFrame
) -> DataFrame:
    """Compare invoice balances and stored statuses for ``accounts`` across two ledger versions."""

    def get_balances(ledger: Ledger, suffix: str) -> DataFrame:
        return invoice_balances(ledger).withColumnsRenamed(
            {"remaining_amount": f"remaining_{suffix}", "status": f"status_{suffix}"}
        )

    balances_after = get_balances(after, "after").select(
        *INVOICE, "remaining_after", "status_after"
    )
    return conform_to_schema(
        lookup_join(
            get_balances(before, "before").join(balances_after, INVOICE),
            accounts,
            ACCOUNT_KEY,
            "inner",
        ),
        "side string, invoice_id bigint, invoice_number string, partner_id bigint, "
        f"remaining_before {MONEY}, status_before string, remaining_after {MONEY}, "
        "status_after string",
    )
