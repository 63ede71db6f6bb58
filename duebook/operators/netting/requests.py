"""Validate netting requests and compute the netted amount for each."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, inline, lit, when

from duebook.functions.money import zero_if_null
from duebook.functions.text import match_key
from duebook.ledger import Ledger
from duebook.operators.balances import restrict_to_invoices, open_items
from duebook.operators.netting.sequencing import settle_in_order
from duebook.operators.partners import lookup_partners_by_code
from duebook.plans.frames import conform_to_schema, union_by_name
from duebook.plans.joins import lookup_join
from duebook.plans.scratch import materialize
from duebook.plans.windows import with_window_measures, running_sum
from duebook.schema import ACCOUNT_KEY, AP, AR, MONEY_TOTAL, ROLES

_OPEN_TOTAL_COLUMNS = {AR: "open_ar", AP: "open_ap"}


@dataclass(frozen=True)
class NettingPlan:
    """The ``offsets`` to post and the open ``items`` of the affected accounts.

    Each offset has a ``request_id`` (its sort key), the ids and codes of both accounts, a
    ``payment_date`` and a positive ``netted_amount``. Both DataFrames are materialized.
    """

    offsets: DataFrame
    items: DataFrame

    @cached_property
    def most_steps(self) -> int:
        """Upper bound on the payment count: each exhausts an item or one side of an offset."""
        return self.items.count() + 2 * self.offsets.count()


def explode_accounts() -> Column:
    """Explode ``customer_id`` and ``supplier_id`` into two rows of ``side`` and ``partner_id``."""
    account_structs = (
        f"named_struct('side', '{side}', 'partner_id', {role}_id)"
        for side, role in ROLES.items()
    )
    return inline(expr(f"array({', '.join(account_structs)})"))


def validate_requests(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Add ``customer_id``, ``supplier_id``, their ``company`` (the tax code) and any ``refusal``.

    A request is rejected with ``PARTNER_NOT_FOUND`` unless both codes match non-deleted partners,
    and with ``TAX_CODE_MISMATCH`` unless those partners have the same tax code.
    """
    resolved = requests
    for side, role in ROLES.items():
        code_key = match_key(f"{role}_code").alias("code_key")
        lookup_keys = requests.select(lit(side).alias("side"), code_key)
        partners = lookup_partners_by_code(ledger.only(side), lookup_keys).select(
            "code_key",
            col("partner_id").alias(f"{role}_id"),
            match_key("tax_code").alias(f"{role}_company"),
        )
        resolved = lookup_join(
            resolved.select("*", code_key), partners, ["code_key"]
        ).drop("code_key")
    return resolved.selectExpr(
        *requests.columns,
        "customer_id",
        "supplier_id",
        "customer_company AS company",
        """CASE WHEN customer_id IS NULL OR supplier_id IS NULL THEN 'PARTNER_NOT_FOUND'
                WHEN (customer_company = supplier_company) IS NOT TRUE THEN 'TAX_CODE_MISMATCH'
           END AS refusal""",
    )


def get_requested_accounts(validated_requests: DataFrame) -> DataFrame:
    """Return the distinct accounts referenced by valid requests."""
    return (
        validated_requests.where("refusal IS NULL")
        .select(explode_accounts())
        .distinct()
    )


def _get_open_items(ledger: Ledger, accounts: DataFrame) -> DataFrame:
    """Return the open invoices of ``accounts``, scanning invoices and payments once each."""
    item_columns = [*ACCOUNT_KEY, "invoice_id", "invoice_date"]
    account_invoices = ledger.live.invoices.join(accounts, ACCOUNT_KEY, "left_semi")
    invoices = materialize(
        account_invoices.select(*item_columns, "total_amount", "is_deleted")
    )
    return materialize(
        open_items(restrict_to_invoices(ledger, invoices)).select(
            *item_columns, "remaining_amount"
        )
    )


def _get_open_totals(items: DataFrame) -> DataFrame:
    return items.groupBy(*ACCOUNT_KEY).agg(
        F.sum("remaining_amount").alias("open_amount")
    )


def plan_requests(
    ledger: Ledger, validated_requests: DataFrame, default_date: date
) -> NettingPlan:
    """Compute the offsets, applying each request to the balances left by earlier requests.

    Requests without a date use ``default_date``; dates do not affect amounts. The first request for
    a pair exhausts one of its two balances, so duplicate requests for that pair net nothing.
    """
    items = _get_open_items(ledger, get_requested_accounts(validated_requests))
    pairs = (
        validated_requests.where("refusal IS NULL")
        .groupBy("company", "customer_id", "supplier_id")
        .agg(F.min("request_id").alias("request_id"))
    )
    for side, role in ROLES.items():
        totals = _get_open_totals(items.where(col("side") == side)).selectExpr(
            f"partner_id AS {role}_id", f"open_amount AS {_OPEN_TOTAL_COLUMNS[side]}"
        )
        pairs = lookup_join(pairs, totals, [f"{role}_id"], "inner")
    request_details = validated_requests.select(
        "request_id",
        "customer_code",
        "supplier_code",
        coalesce("netting_date", lit(default_date)).alias("payment_date"),
    )
    offsets = materialize(settle_in_order(pairs).join(request_details, "request_id"))
    return NettingPlan(offsets, items)


def get_request_outcomes(validated_requests: DataFrame, plan: NettingPlan) -> DataFrame:
    """Return each request's ``outcome`` and, if valid, its netted amount and prior open totals."""
    account_entries = (
        validated_requests.where("refusal IS NULL")
        .join(plan.offsets.select("request_id", "netted_amount"), "request_id", "left")
        .select(
            "request_id",
            zero_if_null("netted_amount").alias("netted_amount"),
            explode_accounts(),
        )
    )
    running_totals = with_window_measures(
        materialize(
            lookup_join(account_entries, _get_open_totals(plan.items), ACCOUNT_KEY)
        ),
        ACCOUNT_KEY,
        ["request_id"],
        netted_so_far=running_sum(col("netted_amount")),
    )
    opening_balance = (
        zero_if_null("open_amount") - col("netted_so_far") + col("netted_amount")
    )
    accepted = (
        running_totals.groupBy("request_id", "netted_amount")
        .agg(
            *(
                F.max(when(col("side") == side, opening_balance)).alias(name)
                for side, name in _OPEN_TOTAL_COLUMNS.items()
            )
        )
        .withColumn(
            "outcome", expr("IF(netted_amount > 0, 'NETTED', 'NOTHING_TO_NET')")
        )
    )
    rejected = validated_requests.where("refusal IS NOT NULL").selectExpr(
        "request_id", "refusal AS outcome"
    )
    return conform_to_schema(
        union_by_name([accepted, rejected]),
        f"request_id bigint, outcome string, open_ar {MONEY_TOTAL}, open_ap {MONEY_TOTAL}, "
        f"netted_amount {MONEY_TOTAL}",
    )
