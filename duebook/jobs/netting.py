"""Jobs that post netting payments to both sides of the ledger."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from duebook.operators.identifiers import appended_rows
from duebook.operators.netting.allocation import (
    get_netted_statuses,
    build_netting_payments,
    with_statuses,
)
from duebook.operators.netting.companies import plan_single_pairs
from duebook.operators.netting.requests import (
    NettingPlan,
    validate_requests,
    plan_requests,
)
from duebook.plans.scratch import materialize
from duebook.schema import INVOICES, NETTING_REQUESTS, PAYMENTS, SIDES, Table
from duebook.sources.store import Append, Change, Draft, Rewrite, Version, build_inserts

ALLOCATIONS = "netting_allocations"
VALID_REQUESTS = "valid_requests"
REJECTED_REQUESTS = "refused_requests"


def net_requests(draft: Draft, requests: DataFrame, now: datetime) -> None:
    """Process netting requests in ``request_id`` order and record the rejected ones."""
    ledger = draft.ledger()
    validated = materialize(validate_requests(ledger, requests))
    draft.write(
        *_build_netting_changes(
            draft, plan_requests(ledger, validated, now.date()), now
        ),
        Append(VALID_REQUESTS, validated.where("refusal IS NULL")),
        Append(REJECTED_REQUESTS, validated.where("refusal IS NOT NULL")),
    )


def net_pair(
    draft: Draft, customer_code: str, supplier_code: str, day: date, now: datetime
) -> None:
    """Net one customer against one supplier, or raise ``ValueError`` with the rejection reason.

    The payments are dated ``day``. They do not come from a request feed, so ``request_id`` is 0.
    """
    ledger = draft.ledger()
    request = [(0, customer_code, supplier_code, day, now)]
    validated = materialize(
        validate_requests(
            ledger, draft.spark.createDataFrame(request, NETTING_REQUESTS.schema)
        )
    )
    if rejection_reason := validated.first().refusal:
        raise ValueError(
            f"{customer_code} cannot be netted with {supplier_code}: {rejection_reason}"
        )
    draft.write(
        *_build_netting_changes(draft, plan_requests(ledger, validated, day), now)
    )


def net_single_pairs(draft: Draft, now: datetime) -> None:
    """Net every company that has exactly one customer and one supplier account."""
    ledger = draft.ledger()
    draft.write(
        *_build_netting_changes(draft, plan_single_pairs(ledger, now.date()), now)
    )


def _build_netting_changes(
    draft: Draft, plan: NettingPlan, now: datetime
) -> list[Change]:
    payments = materialize(build_netting_payments(draft.newest(), plan, now))
    audit_columns = [
        "request_id",
        "customer_id",
        "supplier_id",
        "remaining_after",
        "new_status",
    ]

    def build_status_rewrite(side: str) -> Rewrite:
        side_payments = payments.where(f"side = '{side}'")
        update_statuses = partial(
            with_statuses, statuses=get_netted_statuses(side_payments), now=now
        )
        return Rewrite(Table(side, INVOICES).name, side_payments, update_statuses)

    return [
        *build_inserts(PAYMENTS, payments),
        *map(build_status_rewrite, SIDES),
        Append(ALLOCATIONS, payments.select("side", "payment_id", *audit_columns)),
    ]


def get_netting_payments(version: Version) -> DataFrame:
    """Return the stored netting payments with their request and allocation details."""
    return appended_rows(
        version.ledger().payments, version.read(ALLOCATIONS), "payment_id"
    )
