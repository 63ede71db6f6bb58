"""Compute netted amounts for requests that apply sequentially to shared accounts.

A request nets the smaller of its two balances after all earlier requests are applied. A pair that
shares no account with another pair needs only that comparison. The rest must be processed in order,
but only within a company, because both accounts of a request have the same tax code. Companies are
therefore replayed in parallel, with a bounded number of pairs per iteration.

A *pairs* DataFrame has ``request_id``, ``company``, ``customer_id``, ``supplier_id`` and the two
positive balances ``open_ar`` and ``open_ap``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, inline, least

from duebook.functions.money import zero_if_null
from duebook.plans.frames import union_by_name
from duebook.plans.joins import lookup_join
from duebook.plans.scratch import materialize, materialize_with_count
from duebook.plans.windows import with_window_measures, row_number, running_sum
from duebook.schema import MONEY_TOTAL

MAX_REPLAYED_PAIRS = 200_000

_BALANCE_COLUMNS = {"customer_id": "open_ar", "supplier_id": "open_ap"}
_SETTLED_COLUMNS = ["request_id", "customer_id", "supplier_id", "netted_amount"]


def settle_in_order(
    pairs: DataFrame, max_replayed_pairs: int = MAX_REPLAYED_PAIRS
) -> DataFrame:
    """Settle pairs in request order and return those with a positive ``netted_amount``.

    Each iteration settles the independent pairs and replays the earliest ``max_replayed_pairs``
    dependent pairs per company. If any remain, running sums settle the hot accounts (those that
    appear in many pairs).
    """
    settled_batches = []
    pending, pending_count = materialize_with_count(pairs)
    while True:
        flagged = _flag_shared_accounts(pending)
        amount = least("open_ar", "open_ap")
        independent = (
            flagged.where("NOT shares")
            .withColumn("netted_amount", amount)
            .select(*_SETTLED_COLUMNS)
        )
        ranked = with_window_measures(
            flagged.where("shares"),
            ["company"],
            ["request_id"],
            pending_count,
            turn=row_number(),
        )
        batch = independent.unionByName(
            _replay(ranked.where(col("turn") <= max_replayed_pairs))
        )
        if pending_count <= max_replayed_pairs:
            return union_by_name([*settled_batches, batch]).where("netted_amount > 0")
        settled_batches.append(materialize(batch))
        pending = materialize(_get_pending_pairs(pending, settled_batches[-1]))
        settled_batches.append(materialize(_settle_unblocked(pending)))
        pending, pending_count = materialize_with_count(
            _get_pending_pairs(pending, settled_batches[-1])
        )


def _flag_shared_accounts(pairs: DataFrame) -> DataFrame:
    """Add a ``shares`` flag that is true if another pair has the same customer or supplier."""
    with_counts = pairs
    for account_col in _BALANCE_COLUMNS:
        pair_counts = pairs.groupBy(account_col).agg(
            count("*").alias(f"uses_of_{account_col}")
        )
        with_counts = lookup_join(
            with_counts, pair_counts.where(f"uses_of_{account_col} > 1"), [account_col]
        )
    is_shared = coalesce(
        *(f"uses_of_{account_col}" for account_col in _BALANCE_COLUMNS)
    ).isNotNull()
    return with_counts.select(*pairs.columns, is_shared.alias("shares"))


def _replay(pairs: DataFrame) -> DataFrame:
    """Apply each company's requests in order, keeping only one company's balances in memory."""
    input_columns = ["company", "customer_id", "supplier_id", "open_ar", "open_ap"]

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_company = None
        ar_balances = {}
        ap_balances = {}
        for batch in batches:
            amounts = []
            columns = (
                batch[name].to_numpy(zero_copy_only=False).tolist()
                for name in input_columns
            )
            for company, customer, supplier, open_ar, open_ap in zip(*columns):
                if company != current_company:
                    current_company = company
                    ar_balances = {}
                    ap_balances = {}
                receivable = ar_balances.get(customer, open_ar)
                payable = ap_balances.get(supplier, open_ap)
                amounts.append(amount := min(receivable, payable))
                ar_balances[customer], ap_balances[supplier] = (
                    receivable - amount,
                    payable - amount,
                )
            ids = batch.select(["request_id", "customer_id", "supplier_id"])
            yield ids.append_column(
                "netted_amount", pa.array(amounts, pa.decimal128(28, 2))
            )

    schema = f"request_id long, customer_id long, supplier_id long, netted_amount {MONEY_TOTAL}"
    sorted_pairs = pairs.repartition("company").sortWithinPartitions(
        "company", "request_id"
    )
    return sorted_pairs.mapInArrow(replay_partition, schema)


def _settle_unblocked(pairs: DataFrame) -> DataFrame:
    """Settle each account's leading requests that are also first for their opposite account.

    Each such request can net up to the opposite account's full balance (its ``offer``), so a
    running sum of ``offer`` determines how much of this account's balance remains for it.
    """
    for account_col in _BALANCE_COLUMNS:
        first_requests = pairs.groupBy(account_col).agg(
            F.min("request_id").alias(f"next_of_{account_col}")
        )
        pairs = lookup_join(pairs, first_requests, [account_col])
    account_structs = expr(
        """array(
            named_struct('side', 'AR', 'partner_id', customer_id, 'balance', open_ar,
                         'offer', open_ap, 'waits', int(request_id > next_of_supplier_id)),
            named_struct('side', 'AP', 'partner_id', supplier_id, 'balance', open_ap,
                         'offer', open_ar, 'waits', int(request_id > next_of_customer_id)))"""
    )
    running_totals = with_window_measures(
        materialize(
            pairs.select("request_id", *_BALANCE_COLUMNS, inline(account_structs))
        ),
        ["side", "partner_id"],
        ["request_id"],
        offered=running_sum(col("offer")),
        waiting=running_sum(col("waits")),
    )
    amount = expr("greatest(least(offer, balance - (offered - offer)), 0)").cast(
        MONEY_TOTAL
    )
    unblocked = running_totals.where("waiting = 0").withColumn("netted_amount", amount)
    return unblocked.select(*_SETTLED_COLUMNS).distinct()


def _get_pending_pairs(pairs: DataFrame, settled: DataFrame) -> DataFrame:
    """Return unsettled pairs with updated balances, dropping those with nothing left to net."""
    pending = pairs.join(settled.select("request_id"), "request_id", "left_anti")
    for account_col, balance_col in _BALANCE_COLUMNS.items():
        netted_totals = settled.groupBy(account_col).agg(
            F.sum("netted_amount").alias("spent")
        )
        remaining = (col(balance_col) - zero_if_null("spent")).cast(MONEY_TOTAL)
        pending = (
            lookup_join(pending, netted_totals, [account_col])
            .withColumn(balance_col, remaining)
            .drop("spent")
        )
    return pending.where("open_ar > 0 AND open_ap > 0")
