"""Tests for entity resolution: fuzzy name matching, related partner groups and deduplication."""

from __future__ import annotations

import itertools
import re
import unicodedata
from collections import defaultdict

import pytest

from duebook import AP, AR
from duebook.jobs.maintenance import MERGED_PARTNERS, merge_duplicate_partners
from duebook.operators.quality import find_ledger_violations
from duebook.queries import audit, load_reference_sql, maintenance
from tests.books import LONG_AGO, NOW, LedgerBuilder
from tests.brute_force import edit_distance, find_connected_components
from tests.comparing import assert_same_rows, load_duckdb, collect_sorted_rows


def _normalize_key(text):
    return (text or "").rstrip(" ").upper()


def _normalize_name(name):
    return re.sub(
        "[^a-z0-9]", "", unicodedata.normalize("NFD", name.lower()).replace("đ", "d")
    )


@pytest.fixture(params=["supplied", "odd", "empty"])
def folder(request, data_folder, odd_folder, empty_folder):
    folders = {
        "supplied": data_folder("sf0.01"),
        "odd": odd_folder,
        "empty": empty_folder,
    }
    return folders[request.param]


def _load_accounts(folder):
    with load_duckdb(folder) as connection:
        return (
            connection.sql(
                f"""SELECT * FROM ({load_reference_sql("open_balance")}) JOIN (
                    SELECT 'AR' AS side, customer_id AS partner_id, * FROM ar_customers
                    UNION ALL BY NAME
                    SELECT 'AP' AS side, supplier_id AS partner_id, * FROM ap_suppliers
                ) USING (side, partner_id)"""
            )
            .to_arrow_table()
            .to_pylist()
        )


def test_similar_names_match_brute_force_comparison(spark, folder):
    named_accounts = [
        (_normalize_name(account["company_name"]), account)
        for account in _load_accounts(folder)
    ]
    candidates_by_side = (
        [(n, a) for n, a in named_accounts if a["side"] == side and len(n) >= 8]
        for side in (AR, AP)
    )
    expected = []
    for (ar_name, customer), (ap_name, supplier) in itertools.product(
        *candidates_by_side
    ):
        # One edit cannot change both the prefix and the suffix, so checking them first
        # avoids most of the expensive edit distance calls.
        if (
            ar_name[:3] == ap_name[:3] or ar_name[-3:] == ap_name[-3:]
        ) and edit_distance(ar_name, ap_name) <= 1:
            tax_codes = {
                _normalize_key(customer["tax_code"]),
                _normalize_key(supplier["tax_code"]),
            }
            tax_match = (
                "UNKNOWN"
                if "" in tax_codes
                else "SAME" if len(tax_codes) == 1 else "DIFFERENT"
            )
            ids = (customer["partner_id"], supplier["partner_id"])
            expected.append((*ids, edit_distance(ar_name, ap_name), tax_match))
    assert_same_rows(audit.similar_partner_names(spark, folder), expected)


def test_related_groups_match_brute_force_connected_components(spark, folder):
    accounts = {(a["side"] == AP, a["partner_id"]): a for a in _load_accounts(folder)}
    edges = [
        (node, (key_type, value))
        for node, a in accounts.items()
        for key_type, value in enumerate(
            [
                node,
                _normalize_key(a["tax_code"]),
                _normalize_key(a["email"]),
                re.sub("[^0-9]", "", a["phone"] or ""),
            ]
        )
        if value
    ]
    groups = defaultdict(list)
    for node, root in find_connected_components(edges).items():
        groups[root].append(accounts[node])
    expected = [
        (
            *(
                account[column]
                for account in (member, accounts[root])
                for column in ("side", "partner_id")
            ),
            len(members),
            *(
                sum(m["open_amount"] for m in members if m["side"] == side)
                for side in (AR, AP)
            ),
        )
        for root, members in groups.items()
        for member in members
    ]
    assert_same_rows(audit.related_partner_groups(spark, folder), expected)


def test_deduplication_requires_two_matching_attributes(folder_of, store_of):
    builder = LedgerBuilder().partner(
        AR,
        1,
        company_name="Đông Á Timber",
        tax_code="T1",
        phone="+1 23",
        credit_limit=5,
    )
    builder.partner(AR, 2, company_name="DONG A TIMBERS", phone="123", email=" ")
    builder.partner(
        AR, 3, company_name="Renamed", tax_code="t1", phone="1-23", email="a@x.example"
    )
    builder.partner(
        AR,
        4,
        company_name="Dong A Timber",
        tax_code="T2",
        phone="123",
        credit_limit=9,
        updated_at="2020-01-01",
    )
    builder.partner(AR, 5, company_name="Dong A Timber", tax_code="T5")
    builder.partner(
        AR, 6, company_name="Same bookkeeper", phone="123", email="a@x.example"
    )
    builder.partner(AR, 7, company_name="Same tax code only", tax_code="T1")
    builder.partner(AP, 1, company_name="Đông Á Timber", tax_code="T1", phone="+1 23")
    for invoice_id, partner_id in enumerate([1, 2, 2, 4, 5]):
        builder.invoice(AR, invoice_id, partner_id, 10, is_deleted=partner_id == 4)
    store = store_of(folder_of(builder))
    version = store.apply(merge_duplicate_partners, NOW)

    log_columns = (
        "partner_id",
        "merge_action",
        "survivor_id",
        "invoices_moved",
        "tax_code_conflict",
    )
    assert collect_sorted_rows(version.read(MERGED_PARTNERS), *log_columns) == [
        (1, "MERGED", 2, 1, False),
        (2, "KEPT", 2, 0, False),
        (3, "MERGED", 2, 0, False),
        (4, "REVIEW", 2, 0, True),
    ]
    active_customers_df = version.read("ar_customers").where(
        "customer_id < 5 AND NOT is_deleted"
    )
    customer_columns = ("company_name", "tax_code", "email", "phone", "credit_limit")
    assert collect_sorted_rows(active_customers_df, *customer_columns) == [
        ("DONG A TIMBERS", "t1", "a@x.example", "123", 5),
        ("Dong A Timber", "T2", None, "123", 9),
    ]
    assert collect_sorted_rows(
        version.read("ar_invoices"), "invoice_id", "customer_id", "updated_at"
    ) == [
        (0, 2, NOW),
        (1, 2, LONG_AGO),
        (2, 2, LONG_AGO),
        (3, 4, LONG_AGO),
        (4, 5, LONG_AGO),
    ]
    assert find_ledger_violations(version.ledger()).isEmpty()


def test_deduplication_ignores_placeholder_values(folder_of, store_of):
    placeholders = [
        ("N/A", "n/a", "-"),
        ("0000000000", "none@firm.example", "999-9999"),
    ]
    builder = LedgerBuilder()
    for n, name in enumerate(
        ["Harbour Timber", "Quill Printing", "Northern Dairy"] * 2
    ):
        tax_code, email, phone = placeholders[n // 3]
        builder.partner(
            AR, n, company_name=name, tax_code=tax_code, email=email, phone=phone
        )
    version = store_of(folder_of(builder)).apply(merge_duplicate_partners, NOW)
    assert version.read(MERGED_PARTNERS).isEmpty()


def test_every_merged_partner_references_a_survivor(spark, folder):
    log_df = maintenance.merge_duplicate_partners(spark, folder)
    survivor_keys = collect_sorted_rows(
        log_df.where("merge_action = 'KEPT'"), "side", "partner_id"
    )
    merged_df = log_df.where("merge_action = 'MERGED'")
    assert merged_df.where("tax_code_conflict").isEmpty()
    assert (
        sorted(
            set(
                collect_sorted_rows(
                    log_df.where("merge_action != 'KEPT'"), "side", "survivor_id"
                )
            )
        )
        == survivor_keys
    )
    assert not set(collect_sorted_rows(merged_df, "side", "partner_id")) & set(
        survivor_keys
    )
