"""Company-level netting without explicit requests.

A company consists of all AR and AP accounts that share a tax code. Accounts with a null or blank
tax code belong to no company.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, lit, struct, when

from duebook.functions.money import sum_if
from duebook.functions.text import link_key
from duebook.ledger import Ledger
from duebook.operators.balances import open_balances, open_items
from duebook.operators.netting.requests import NettingPlan, explode_accounts
from duebook.plans.frames import conform_to_schema
from duebook.plans.joins import lookup_join, tiled_join
from duebook.plans.matching import match_in_order
from duebook.plans.scratch import materialize
from duebook.plans.windows import with_window_measures, row_number
from duebook.schema import ACCOUNT_KEY, AP, AR, MONEY_TOTAL, ROLES


def _account_counts() -> list[Column]:
    return [
        count_if(col("side") == side).alias(f"{role}_accounts")
        for side, role in ROLES.items()
    ]


def _open_sums(column: str) -> list[Column]:
    return [
        sum_if(col("side") == side, column).alias(f"open_{side.lower()}")
        for side in ROLES
    ]


def _get_account_balances(ledger: Ledger) -> DataFrame:
    return open_balances(ledger).select(
        *ACCOUNT_KEY, link_key("tax_code").alias("tax_code"), "open_amount"
    )


def _find_two_sided_companies(ledger: Ledger) -> DataFrame:
    """Return the account count and lowest-id account per side for companies in both AR and AP."""
    first_accounts = (
        F.min(when(col("side") == side, struct("partner_id", "partner_code"))).alias(
            role
        )
        for side, role in ROLES.items()
    )
    return (
        ledger.live.partners.groupBy(link_key("tax_code").alias("tax_code"))
        .agg(*_account_counts(), *first_accounts)
        .where(
            "tax_code IS NOT NULL AND customer_accounts > 0 AND supplier_accounts > 0"
        )
    )


def net_positions(ledger: Ledger) -> DataFrame:
    """Return open AR, open AP and net position per company, grouping missing tax codes as ''."""
    companies = (
        _get_account_balances(ledger)
        .fillna("", "tax_code")
        .groupBy("tax_code")
        .agg(*_account_counts(), *_open_sums("open_amount"))
        .selectExpr(
            "*",
            "open_ar - open_ap AS net_position",
            "IF(tax_code = '', 0, least(open_ar, open_ap)) AS nettable_amount",
        )
    )
    return conform_to_schema(
        companies,
        "tax_code string, customer_accounts bigint, supplier_accounts bigint, "
        f"open_ar {MONEY_TOTAL}, open_ap {MONEY_TOTAL}, net_position {MONEY_TOTAL}, "
        f"nettable_amount {MONEY_TOTAL}",
    )


def find_matching_pairs(ledger: Ledger) -> DataFrame:
    """Return all customer-supplier pairs that share a tax code, with their nettable amounts.

    If an account is in several pairs, the amounts depend on the netting order. Such pairs are
    marked ``PARTNER_REPEATED`` and have a null amount; see :func:`plan_multi_account_steps`.
    """
    accounts = materialize(_get_account_balances(ledger).where("tax_code IS NOT NULL"))
    customers, suppliers = (
        accounts.where(col("side") == side).selectExpr(
            "tax_code",
            f"partner_id AS {ROLES[side]}_id",
            f"open_amount AS open_{side.lower()}",
        )
        for side in (AR, AP)
    )
    amount = when(expr("left_rows = 1 AND right_rows = 1"), least("open_ar", "open_ap"))
    status = when(amount > 0, "NETTABLE").when(amount == 0, "NOTHING_TO_NET")
    return conform_to_schema(
        tiled_join(customers, suppliers, "tax_code").withColumns(
            {"netting_amount": amount, "verdict": status.otherwise("PARTNER_REPEATED")}
        ),
        f"customer_id bigint, supplier_id bigint, tax_code string, open_ar {MONEY_TOTAL}, "
        f"open_ap {MONEY_TOTAL}, netting_amount {MONEY_TOTAL}, verdict string",
    )


def plan_single_pairs(ledger: Ledger, payment_date: date) -> NettingPlan:
    """Plan offsets for all companies that have exactly one customer and one supplier account.

    These pairs never share an account, so the customer id serves as the ``request_id``.
    """
    pairs = materialize(
        _find_two_sided_companies(ledger)
        .where("customer_accounts = 1 AND supplier_accounts = 1")
        .selectExpr(
            "customer.partner_id AS request_id",
            *(f"{role}.partner_id AS {role}_id" for role in ROLES.values()),
            *(f"{role}.partner_code AS {role}_code" for role in ROLES.values()),
        )
    )
    items = materialize(
        open_items(ledger)
        .join(pairs.select("request_id", explode_accounts()), ACCOUNT_KEY)
        .select(
            "request_id", *ACCOUNT_KEY, "invoice_id", "invoice_date", "remaining_amount"
        )
    )
    offsets = (
        items.groupBy("request_id")
        .agg(least(*_open_sums("remaining_amount")).alias("netted_amount"))
        .where("netted_amount > 0")
        .join(pairs, "request_id")
        .withColumn("payment_date", lit(payment_date))
    )
    return NettingPlan(materialize(offsets), items)


def plan_multi_account_steps(ledger: Ledger) -> DataFrame:
    """Plan netting for companies with three or more accounts without double-counting balances.

    Pairs are processed by customer id, then supplier id, each netting the smaller of its two
    remaining balances. This is equivalent to FIFO matching of customers against suppliers, so
    only pairs with a nonzero netted amount are generated.
    """
    companies = _find_two_sided_companies(ledger).where(
        "customer_accounts + supplier_accounts >= 3"
    )
    open_accounts = _get_account_balances(ledger).where("open_amount > 0")
    accounts = lookup_join(
        open_accounts, companies, ["tax_code"], "left_semi"
    ).selectExpr(
        "tax_code",
        f"side = '{AR}' AS is_source",
        "partner_id AS item_id",
        "open_amount AS amount",
    )
    steps = match_in_order(materialize(accounts), ["tax_code"], ["item_id"]).toDF(
        "tax_code", "customer_id", "supplier_id", "netted_amount", "ar_left", "ap_left"
    )
    return conform_to_schema(
        with_window_measures(
            materialize(steps),
            ["tax_code"],
            ["customer_id", "supplier_id"],
            step_no=row_number(),
        ),
        "tax_code string, step_no bigint, customer_id bigint, supplier_id bigint, "
        f"netted_amount {MONEY_TOTAL}, ar_left {MONEY_TOTAL}, ap_left {MONEY_TOTAL}",
    )
