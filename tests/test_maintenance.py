"""Tests for the maintenance jobs that modify stored rows, and for the daily close."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from duebook import AP, AR, TableStore
from duebook.jobs import close, maintenance
from duebook.jobs.intake import ingest_submissions
from duebook.jobs.netting import net_requests
from duebook.jobs.payments import record_payments
from duebook.operators.quality import find_ledger_violations
from duebook.operators.updates import UPDATABLE_COLUMNS
from duebook.queries import load_reference_sql
from duebook.schema import (
    NETTING_REQUESTS,
    PARTNERS,
    PAYMENTS,
    SIDES,
    SUBMISSIONS,
    TABLES,
    UPDATES,
    load_feed,
)
from duebook.sources.files import read_table
from duebook.sources.outbox import DUE_SOON_DIGEST, OVERDUE_NOTICES, Outbox
from tests.books import LONG_AGO, NOW, TODAY, LedgerBuilder, build_sample_ledger
from tests.comparing import (
    assert_same_rows,
    load_duckdb,
    collect_sorted_rows,
    collect_sorted_values,
)

LATER = NOW + timedelta(days=1)


def test_updates_are_idempotent_and_invalid_ones_are_quarantined(
    spark, folder_of, store_of
):
    builder = build_sample_ledger().update(
        "ar_customers", "cust-001", "2026-07-20 11:00", new_email="new"
    )
    builder.update(
        "ar_customers", "CUST-001", new_email="old", new_credit_limit=7, new_status="?"
    )
    builder.update("ar_customers", "CUST-002")
    builder.update("ar_customers", "CUST-003", new_email="fine", new_credit_limit=-1)
    builder.update("ar_invoices", "AR-1", new_due_date="2026-02-28").update(
        "ap_invoices", "AR-1"
    )
    folder = folder_of(builder)
    store = store_of(folder)
    updates = read_table(spark, folder, UPDATES)
    for now in (NOW, LATER):
        updated = store.apply(maintenance.apply_updates, updates, now)
        customers = updated.read("ar_customers").where("customer_id <= 3")
        assert collect_sorted_rows(
            customers, "customer_id", "email", "credit_limit", "updated_at"
        ) == [
            (1, "new", 7, NOW),
            (2, "2@firm.example", 0, NOW),
            (3, "3@firm.example", 0, LONG_AGO),
        ]
        assert collect_sorted_rows(
            updated.read(maintenance.REJECTED_UPDATES), "update_id", "refusal"
        ) == [
            (4, "RANGE:credit_limit"),
            (5, "DATE_ORDER:due_date"),
            (6, "UNMATCHED"),
        ]


def test_replayed_update_does_not_overwrite_status_repair(spark, folder_of, store_of):
    builder = build_sample_ledger().update("ar_invoices", "AR-4", new_status="Unpaid")
    builder.update("ar_invoices", "AR-4", new_due_date="2026-09-01")
    folder = folder_of(builder)
    store = store_of(folder)
    updates = read_table(spark, folder, UPDATES)
    store.apply(maintenance.apply_updates, updates.where("update_id = 1"), NOW)
    for stale_ids in ([4], []):
        repaired = store.apply(maintenance.repair_statuses, NOW)
        assert (
            collect_sorted_values(
                repaired.read(maintenance.STATUS_REPAIRS), "invoice_id"
            )
            == stale_ids
        )

    updated = store.apply(maintenance.apply_updates, updates, LATER).ledger()
    changed_invoices = updated.written_at(LATER).invoices
    assert collect_sorted_rows(
        changed_invoices, "invoice_id", "status", "due_date"
    ) == [(4, "Paid", date(2026, 9, 1))]
    assert updated.invoices.count() == 11


def test_repeated_partner_upsert_inserts_no_rows(spark, folder_of, store_of):
    builder = build_sample_ledger().partner(AR, 8, credit_limit=5, is_deleted=True)
    builder.line(
        PARTNERS, partner_code="cust-008", company_name="Renamed", credit_limit=9
    )
    builder.line(PARTNERS, partner_code="NEW", company_name="First")
    builder.line(PARTNERS, partner_code="new ", company_name="Second", credit_limit=9)
    builder.line(PARTNERS, partner_code="NEW", company_name=None)
    folder = folder_of(builder)
    store = store_of(folder)
    lines = read_table(spark, folder, load_feed(PARTNERS))
    for action in ("INSERTED", "UPDATED"):
        merged = store.apply(maintenance.upsert_partners, lines, NOW)
        actions = merged.read(maintenance.UPSERTED_PARTNERS)
        assert collect_sorted_rows(actions, "partner_id", "merge_action") == [
            (8, "UPDATED"),
            (9, action),
        ]
    columns = (
        "customer_code",
        "company_name",
        "credit_limit",
        "is_deleted",
        "created_at",
    )
    assert collect_sorted_rows(
        merged.read("ar_customers").where("customer_id > 5"), *columns
    ) == [
        ("CUST-008", "Renamed", 5, True, LONG_AGO),
        ("new ", "Second", 0, False, NOW),
    ]
    invalid_lines = merged.read(maintenance.INVALID_PARTNER_LINES)
    assert set(collect_sorted_rows(invalid_lines, "line_id", "broken_rule")) == {
        (4, "REQUIRED:company_name")
    }


def test_balance_refresh_handles_same_timestamp_late_updated_and_deleted_rows(
    spark, folder_of, store_of
):
    builder = build_sample_ledger().submission().request("CUST-005", "SUPP-005")
    builder.line(PAYMENTS, invoice_id=1, payment_number="LATE", amount_paid=500_000)
    builder.update("ar_payments", "PAY-AR-1", new_amount_paid=7_000_000)
    builder.update("ar_payments", "PAY-AR-2", new_is_deleted=True)
    builder.update("ar_invoices", "AR-3", new_is_deleted=True)
    folder = folder_of(builder)
    store = store_of(folder, ids_per_partition=2)

    def run_and_get_balances(job, feed, now):
        store.apply(job, read_table(spark, folder, feed), now)
        balances = store.apply(maintenance.refresh_balances).read(
            maintenance.INVOICE_BALANCES
        )
        return dict(
            collect_sorted_rows(
                balances.where("side = 'AR'"), "invoice_id", "remaining_amount"
            )
        )

    expected = {
        1: 49_500_000,
        2: 37_000_000,
        3: 27_500_000,
        4: 0,
        5: 55_000_000,
        6: 132_000_000,
        7: 110,
    }
    assert run_and_get_balances(ingest_submissions, SUBMISSIONS, NOW) == expected
    expected[6] = 55_000_000
    assert run_and_get_balances(net_requests, NETTING_REQUESTS, NOW) == expected
    expected[1] = 49_000_000
    assert (
        run_and_get_balances(record_payments, load_feed(PAYMENTS), LONG_AGO) == expected
    )
    expected |= {2: 70_000_000, 4: 33_000_000}
    del expected[3]
    assert (
        run_and_get_balances(maintenance.apply_updates, UPDATES, LONG_AGO) == expected
    )

    balances_before = store.current().tables[maintenance.INVOICE_BALANCES]
    assert (
        store.apply(maintenance.refresh_balances).tables[maintenance.INVOICE_BALANCES]
        == balances_before
    )


def _run_close_in_duckdb(conn):
    """Apply the reference SQL for the three close stages to the DuckDB tables, in order."""
    audit_values = f"false, TIMESTAMP '{NOW}', TIMESTAMP '{NOW}'"
    conn.sql(load_reference_sql("update_rows")).create("changed")
    for table in TABLES:
        assignments = [
            f"{c} = changed.{c}"
            for c in (*UPDATABLE_COLUMNS, "updated_at")
            if c in table.fields
        ]
        conn.sql(
            f"UPDATE {table.name} SET {', '.join(assignments)} FROM changed "
            f"WHERE table_name = '{table.name}' AND row_id = {table.id}"
        )
    conn.sql(load_reference_sql("intake_append")).create("taken")
    for side in SIDES:
        conn.sql(
            f"INSERT INTO {side}_invoices SELECT * EXCLUDE side FROM taken WHERE side = '{side}'"
        )
    conn.sql(load_reference_sql("process_netting")).create("netted")
    for side in SIDES:
        conn.sql(f"""INSERT INTO {side}_payments
                SELECT ('0x' || split_part(payment_number, '-P', 2))::BIGINT, payment_number,
                       invoice_id, payment_date, amount_paid, payment_method, reference_number,
                       {audit_values}
                FROM netted WHERE side = '{side}';
                UPDATE {side}_invoices SET status = new_status, updated_at = TIMESTAMP '{NOW}'
                FROM (SELECT invoice_id AS id, arg_max(new_status, request_id) AS new_status
                      FROM netted WHERE side = '{side}' GROUP BY id)
                WHERE id = invoice_id""")


def test_interrupted_close_resumes_and_matches_reference_sql(
    spark, data_folder, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    folder = data_folder("sf0.01")
    stages = close.STAGES
    monkeypatch.setattr(close, "STAGES", (*stages[:2], (NETTING_REQUESTS, interrupt)))
    with pytest.raises(InterruptedError):
        close.close_day(spark, folder, str(tmp_path), NOW)
    store = TableStore(spark, f"{tmp_path}/ledger")
    assert store.current().number == 0

    monkeypatch.setattr(
        close, "STAGES", (*((feed, interrupt) for feed, _ in stages[:2]), stages[2])
    )
    summaries = [close.close_day(spark, folder, str(tmp_path), NOW) for _ in range(2)]
    snapshot = store.current()
    assert snapshot.number == 1
    assert find_ledger_violations(snapshot.ledger()).isEmpty()
    for quarantine_table in (
        "refused_updates",
        "rejected_submissions",
        "refused_requests",
    ):
        assert not snapshot.read(quarantine_table).isEmpty()
    for audit_table in (
        "accepted_submissions",
        "valid_requests",
        "netting_allocations",
    ):
        assert not snapshot.read(audit_table).isEmpty()

    with load_duckdb(folder) as conn:
        _run_close_in_duckdb(conn)
        for table in TABLES:
            assert_same_rows(
                snapshot.read(table.name), conn.table(table.name).fetchall()
            )
        notices, due_soon = (
            conn.sql(load_reference_sql(name))
            for name in ("ar_overdue_notices", "ap_due_soon")
        )
        outbox = Outbox(spark, f"{tmp_path}/outbox")
        assert_same_rows(
            outbox.read(OVERDUE_NOTICES, TODAY).drop("body_html"), notices.fetchall()
        )
        assert sum(
            collect_sorted_values(outbox.read(DUE_SOON_DIGEST, TODAY), "invoice_count")
        ) == len(due_soon)
        expected = []
        for side, reminder_query in ((AR, "ar_overdue_notices"), (AP, "ap_due_soon")):
            expected += conn.sql(
                f"""SELECT '{side}', aging_bucket, count(*), sum(invoice_amount), sum(paid_amount),
                           sum(a.remaining_amount), count(r.invoice_id)
                    FROM ({load_reference_sql(close.AGING_REPORTS[side])}) a
                    LEFT JOIN ({load_reference_sql(reminder_query)}) r ON r.invoice_id = a.invoice_id
                    GROUP BY ALL"""
            ).fetchall()
    for summary in summaries:
        assert_same_rows(summary, expected)


def test_incremental_close_is_not_reverted_by_retrying_an_earlier_close(
    spark, folder_of, tmp_path
):
    monday = (
        build_sample_ledger()
        .submission()
        .update("ar_customers", "CUST-001", new_email="newer")
    )
    tuesday = LedgerBuilder().submission().submission()
    tuesday.update(
        "ar_customers", "CUST-001", "2026-07-01 10:00", update_id=2, new_email="older"
    )
    with pytest.raises(LookupError):
        close.close_day(spark, folder_of(tuesday), str(tmp_path), LATER, carry_on=True)
    summary = collect_sorted_rows(
        close.close_day(spark, folder_of(monday), str(tmp_path), NOW)
    )
    close.close_day(spark, folder_of(tuesday), str(tmp_path), LATER, carry_on=True)
    for incremental in (False, True):
        retry_summary = close.close_day(
            spark, folder_of(monday), str(tmp_path), NOW, incremental
        )
        assert collect_sorted_rows(retry_summary) == summary
    with pytest.raises(ValueError, match="would undo"):
        close.close_day(
            spark, folder_of(monday), str(tmp_path), NOW + timedelta(hours=1)
        )

    snapshot = TableStore(spark, f"{tmp_path}/ledger").current()
    ingested = snapshot.read("ar_invoices").where("invoice_id > 6")
    assert collect_sorted_rows(ingested, "invoice_number", "created_at") == [
        ("NEW-1", NOW),
        ("NEW-2", LATER),
    ]
    assert collect_sorted_values(
        snapshot.read("ar_customers").where("customer_id = 1"), "email"
    ) == ["newer"]
