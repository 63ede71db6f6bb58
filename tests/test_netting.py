"""Tests for netting against hand-computed results and sequential reference implementations."""

from __future__ import annotations

import itertools
from decimal import Decimal
from random import Random

import pytest

from duebook import AP, AR, read_ledger
from duebook.jobs.netting import (
    REJECTED_REQUESTS,
    get_netting_payments,
    net_requests,
    net_single_pairs,
)
from duebook.operators.balances import invoice_balances
from duebook.operators.netting import sequencing
from duebook.operators.netting.companies import plan_multi_account_steps
from duebook.operators.netting.sequencing import settle_in_order
from duebook.operators.quality import find_ledger_violations
from duebook.schema import MONEY_TOTAL, NETTING_REQUESTS
from duebook.sources.files import read_table
from duebook.sources.store import Run
from tests.books import LONG_AGO, NOW, TODAY, LedgerBuilder, build_sample_ledger
from tests.brute_force import allocate_in_order
from tests.comparing import assert_same_rows, collect_sorted_rows, collect_sorted_values

_RANDOM = Random(5)
# Each topology lists one company's requests as (customer, supplier) edges in arrival order.
GRAPH_TOPOLOGIES = {
    "star": [(0, n) for n in range(40)],
    "chain": [((n + 1) // 2, n // 2) for n in range(30)],
    "apart": [(n, n) for n in range(40)],
    "dense": _RANDOM.sample(list(itertools.product(range(12), repeat=2)), 100),
    "small": [(0, 0), (0, 1), (1, 1)],
}


@pytest.fixture
def netting(spark, folder_of, store_of):
    def prepare(builder):
        folder = folder_of(builder)
        return store_of(folder), read_table(spark, folder, NETTING_REQUESTS)

    return prepare


def test_nets_company_once_and_rejects_invalid_requests(netting):
    builder = (
        build_sample_ledger()
        .request("CUST-005", "SUPP-005")
        .request("cust-005", "SUPP-005 ")
    )
    builder.request("CUST-001", "SUPP-001").request("CUST-999", "SUPP-005").request(
        "CUST-005", None
    )
    store, requests = netting(builder)
    netted = store.apply(net_requests, requests, NOW)

    common_values = (77_000_000, TODAY, "Netting", "NETTING-CUST-005-SUPP-005-20260727")
    columns = ("amount_paid", "payment_date", "payment_method", "reference_number")
    assert collect_sorted_rows(
        get_netting_payments(netted), "payment_number", "payment_id", *columns
    ) == [
        ("PAY-AP-NET-5-P3", 3, *common_values),
        ("PAY-AR-NET-6-P3", 3, *common_values),
    ]
    changed = invoice_balances(netted.ledger()).where(
        f"updated_at > TIMESTAMP_NTZ '{LONG_AGO}'"
    )
    assert collect_sorted_rows(
        changed, "side", "invoice_id", "remaining_amount", "status", "updated_at"
    ) == [
        (AP, 5, 0, "Paid", NOW),
        (AR, 6, 55_000_000, "Partially Paid", NOW),
    ]
    assert collect_sorted_rows(
        netted.read(REJECTED_REQUESTS), "request_id", "refusal"
    ) == [
        (3, "TAX_CODE_MISMATCH"),
        (4, "PARTNER_NOT_FOUND"),
        (5, "PARTNER_NOT_FOUND"),
    ]
    assert find_ledger_violations(netted.ledger()).isEmpty()


def test_interrupted_or_repeated_run_creates_no_duplicate_payments(netting):
    store, requests = netting(build_sample_ledger().request("CUST-005", "SUPP-005"))

    def net_and_interrupt(transaction):
        net_requests(transaction, requests, NOW)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        store.apply(net_and_interrupt, run=Run("netting", "monday"))
    assert store.current().ledger().payments.count() == 4
    for run_id in ("monday", "monday", "tuesday"):
        netted = store.apply(net_requests, requests, NOW, run=Run("netting", run_id))
        assert netted.ledger().payments.count() == 6


def test_allocates_by_invoice_date_then_id_without_zero_payments(netting):
    max_long = 2**63 - 1
    builder = LedgerBuilder()
    for side in (AR, AP):
        builder.partner(side, 1, tax_code="T", partner_code=side * 25)
    builder.invoice(AR, 3, 1, 80, "2026-02-01", due="2026-02-01")
    builder.invoice(AR, 2, 1, 50, "2026-02-01", due="2026-09-01")
    builder.invoice(AR, 9, 1, 100, "2026-01-01", status="Paid")
    builder.invoice(AR, 1, 1, 10, "2025-01-01").payment(AR, 1, 500)
    builder.invoice(AP, max_long, 1, 151).payment(
        AP, max_long, 1, payment_id=max_long - 1
    )
    store, _ = netting(builder)
    payments = get_netting_payments(store.apply(net_single_pairs, NOW))
    assert collect_sorted_rows(payments, "invoice_id", "amount_paid") == [
        (2, 50),
        (9, 100),
        (max_long, 150),
    ]
    assert set(collect_sorted_values(payments, "reference_number")) == {
        f"NETTING-{AR * 25}-{AP * 25}"[:100]
    }

    rerun = store.apply(net_single_pairs, NOW)
    assert get_netting_payments(rerun).count() == 3
    assert find_ledger_violations(rerun.ledger()).isEmpty()


@pytest.mark.parametrize("max_replayed", [12, 1000])
def test_shared_account_settlement_matches_sequential_reference(
    spark, tiny_slices, max_replayed
):
    rng = Random(6)
    pairs, expected = [], []
    for offset, (company, edges) in zip(
        itertools.count(0, 1000), GRAPH_TOPOLOGIES.items()
    ):
        opening_ar, opening_ap = (
            [Decimal(rng.randint(50, 60)) for _ in range(40)] for _ in "12"
        )
        opening_ar[0] = Decimal(1500 if company == "star" else 25)
        remaining_ar = list(opening_ar)
        remaining_ap = list(opening_ap)
        for request_index, (customer, supplier) in enumerate(edges):
            ids = (offset + request_index, offset + customer, offset + supplier)
            pairs.append((company, *ids, opening_ar[customer], opening_ap[supplier]))
            amount = min(remaining_ar[customer], remaining_ap[supplier])
            remaining_ar[customer] -= amount
            remaining_ap[supplier] -= amount
            expected += [(*ids, amount)] if amount else []
    df = spark.createDataFrame(
        pairs,
        "company string, request_id long, customer_id long, supplier_id long, "
        f"open_ar {MONEY_TOTAL}, open_ap {MONEY_TOTAL}",
    )
    assert_same_rows(settle_in_order(df, max_replayed), expected)


def test_independent_pairs_are_not_replayed(spark, monkeypatch):
    replayed, original_replay = [], sequencing._replay
    monkeypatch.setattr(
        sequencing,
        "_replay",
        lambda pairs: replayed.append(pairs) or original_replay(pairs),
    )
    pairs = spark.range(5).selectExpr(
        "'' AS company",
        "id AS request_id",
        "least(id, 3) AS customer_id",
        "id AS supplier_id",
        *(
            f"CAST({amount} AS {MONEY_TOTAL}) AS open_{side}"
            for side, amount in (("ar", 7), ("ap", 5))
        ),
    )
    assert collect_sorted_rows(
        settle_in_order(pairs), "request_id", "netted_amount"
    ) == list(enumerate([5, 5, 5, 5, 2]))
    assert [collect_sorted_values(df, "request_id") for df in replayed] == [[3, 4]]


def test_multi_account_plan_matches_sequential_allocation(
    spark, folder_of, tiny_slices
):
    rng, builder = Random(7), LedgerBuilder()
    balances = {
        side: [(n, rng.randrange(5)) for n in range(1, 30)] for side in (AR, AP)
    }
    for side, accounts in balances.items():
        for partner_id, amount in accounts:
            builder.partner(side, partner_id, tax_code=rng.choice(["t1", "T1 "]))
            builder.invoice(side, partner_id, partner_id, amount)
    expected_steps = enumerate(allocate_in_order(balances[AR], balances[AP]), start=1)
    planned = plan_multi_account_steps(read_ledger(spark, folder_of(builder)))
    assert_same_rows(
        planned, [("T1", step_no, *step) for step_no, step in expected_steps]
    )
