"""Streaming tests for out-of-order micro-batches and recovery from mid-run failures."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from duebook import AP, AR, TableStore, read_ledger
from duebook.jobs.intake import ACCEPTED_SUBMISSIONS, REJECTED_SUBMISSIONS
from duebook.jobs.maintenance import APPLIED_UPDATES
from duebook.jobs.netting import ALLOCATIONS, REJECTED_REQUESTS
from duebook.operators.updates import get_updated_rows
from duebook.queries import load_reference_sql
from duebook.schema import INVOICES, PAYMENTS, UPDATES, Table
from duebook.streaming import alerts, feeds, live_tables
from duebook.streaming.runner import StreamRunner
from tests.books import NOW, LedgerBuilder, build_sample_ledger, write_rows
from tests.comparing import assert_same_rows, load_duckdb, collect_sorted_rows
from tests.odd_books import generate_edge_case_ledger

BILLS = Table(AR, INVOICES)
RECEIPTS = Table(AR, PAYMENTS)


@pytest.fixture
def runner_over(store_of, tmp_path):
    def build_runner(folder):
        inbox = f"{tmp_path}/inbox"
        checkpoint = f"{tmp_path}/checkpoint"
        return StreamRunner(store_of(folder), inbox, checkpoint, clock=lambda: NOW)

    return build_runner


def _write_to_inbox(runner, rows_by_source):
    for source, rows in rows_by_source.items():
        Path(runner.folder(source)).mkdir(parents=True, exist_ok=True)
        write_rows(source, rows, f"{runner.folder(source)}/{uuid.uuid4().hex}.parquet")


def _replay_shuffled(runner, start_query, builder, *sources):
    shuffled = {
        s: Random(8).sample(builder.rows[s], len(builder.rows[s])) for s in sources
    }
    for batch_index in range(3):
        _write_to_inbox(
            runner, {source: rows[batch_index::3] for source, rows in shuffled.items()}
        )
        start_query(runner).awaitTermination()
    return runner.store.current()


def _assert_matches_sql_definition(df, query_name, folder):
    with load_duckdb(folder) as connection:
        expected = connection.sql(load_reference_sql(query_name))
        assert_same_rows(df.select(*expected.columns), expected.fetchall())


def test_updates_may_arrive_in_any_order(folder_of, runner_over):
    builder = generate_edge_case_ledger(seed=2)
    folder = folder_of(builder)
    snapshot = _replay_shuffled(
        runner_over(folder), feeds.start_updates, builder, UPDATES
    )
    updated_df = get_updated_rows(snapshot.ledger(), snapshot.read(APPLIED_UPDATES))
    _assert_matches_sql_definition(updated_df, "update_rows", folder)


def test_payments_may_arrive_before_their_invoices(folder_of, runner_over):
    builder = generate_edge_case_ledger(seed=3)
    folder = folder_of(builder)
    snapshot = _replay_shuffled(
        runner_over(folder), live_tables.start_balances, builder, BILLS, RECEIPTS
    )
    balances_df = snapshot.read(live_tables.LIVE_BALANCES).dropna(subset="total_amount")
    balances_df = balances_df.withColumnRenamed("partner_id", "customer_id")
    _assert_matches_sql_definition(balances_df, "invoice_balances_stream", folder)


def test_alerts_wait_for_the_slower_stream(spark, folder_of, runner_over):
    builder = generate_edge_case_ledger(seed=4)
    folder = folder_of(builder)
    runner = runner_over(folder)
    invoices, payments = (
        sorted(builder.rows[table], key=lambda row: row["created_at"])
        for table in (BILLS, RECEIPTS)
    )
    for batch in (
        (invoices[:200], []),
        ([], payments[:50]),
        (invoices[200:], payments[50:]),
    ):
        _write_to_inbox(runner, dict(zip((BILLS, RECEIPTS), batch)))
        alerts.start_credit_alerts(runner).awaitTermination()
    assert not runner.store.current().read(alerts.ALERT_OUTBOX).isEmpty()
    snapshot = runner.store.apply(alerts.release_waiting, read_ledger(spark, folder))
    _assert_matches_sql_definition(
        snapshot.read(alerts.ALERT_OUTBOX), "credit_limit_alerts_stream", folder
    )


def test_alerts_apply_payments_to_stream_only_invoices(spark, folder_of, runner_over):
    folder = folder_of(LedgerBuilder().partner(AR, 1, credit_limit=100))
    runner = replace(runner_over(folder), max_files=1)
    first_batch = LedgerBuilder().invoice(AR, 1, 1, 80, created_at="2026-07-01")
    first_batch.payment(AR, 1, 80, created_at="2026-07-02").payment(
        AR, 3, 50, created_at="2026-07-03"
    )
    first_batch.invoice(AR, 2, 1, 80, created_at="2026-07-04").payment(
        AR, 99, 1, created_at="2026-07-05"
    )
    second_batch = LedgerBuilder().invoice(AR, 3, 1, 50, created_at="2026-07-06")
    second_batch.invoice(AR, 4, 1, 21, created_at="2026-07-07")
    for batch in (first_batch, second_batch):
        _write_to_inbox(runner, batch.rows)
    alerts.start_credit_alerts(runner).awaitTermination()
    assert runner.store.current().number == 2
    snapshot = runner.store.apply(alerts.release_waiting, read_ledger(spark, folder))
    assert collect_sorted_rows(
        snapshot.read(alerts.ALERT_OUTBOX), "invoice_id", "balance_after"
    ) == [(4, 101)]
    assert collect_sorted_rows(snapshot.read("credit_alert_waiting"), "invoice_id") == [
        (99,)
    ]


def _run_and_count_input_rows(query):
    """Await termination and return total input rows. Spark recounts a batch on every read."""
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def _make_paid_invoice(invoice_id):
    created_date = f"2026-07-{invoice_id:02d}"
    builder = LedgerBuilder().invoice(AR, invoice_id, 1, 80, created_at=created_date)
    return builder.payment(
        AR, invoice_id, 80, payment_id=invoice_id, created_at=f"{created_date} 12:00"
    )


def test_alerts_read_each_batch_only_twice(folder_of, runner_over):
    runner = runner_over(folder_of(LedgerBuilder().partner(AR, 1, credit_limit=100)))
    for invoice_id in (1, 2):
        _write_to_inbox(runner, _make_paid_invoice(invoice_id).rows)
        assert _run_and_count_input_rows(alerts.start_credit_alerts(runner)) == 2 * 2


def test_alerts_handle_null_duplicate_and_conflicting_rows(
    spark, folder_of, runner_over
):
    # The invalid rows are synthetic test data.
    stored_ledger = (
        LedgerBuilder().partner(AR, 1, credit_limit=100).invoice(AR, 1, 1, 85)
    )
    folder = folder_of(
        stored_ledger.invoice(AR, 1, 1, 85).invoice(AR, 2, 1, 10, is_deleted=True)
    )
    runner = runner_over(folder)
    batch = LedgerBuilder().invoice(AR, 1, 1, 85, created_at="2026-07-01")
    batch.payment(AR, 1, 5, created_at="2026-07-01")
    # The stored ledger takes precedence and marks invoice 2 as deleted, so its payment is ignored.
    batch.invoice(AR, 2, 1, 10, created_at="2026-07-02").payment(
        AR, 2, 10, created_at="2026-07-03"
    )
    for _ in range(2):
        batch.invoice(AR, 3, 1, 20, created_at="2026-07-04")
    batch.payment(AR, 3, 40, created_at="2026-07-05").payment(
        AR, None, 5, created_at="2026-07-05"
    )
    batch.invoice(AR, 4, None, 500, created_at="2026-07-06").invoice(
        AR, 5, 1, 500, created_at=None
    )
    batch.invoice(AR, 6, 1, None, created_at="2026-07-07")
    batch.invoice(AR, 7, 1, 15, created_at="2026-07-08")
    _write_to_inbox(runner, batch.rows)
    alerts.start_credit_alerts(runner).awaitTermination()
    _write_to_inbox(runner, LedgerBuilder().rows)
    alerts.start_credit_alerts(runner).awaitTermination()

    snapshot = runner.store.apply(alerts.release_waiting, read_ledger(spark, folder))
    alert_rows = collect_sorted_rows(
        snapshot.read(alerts.ALERT_OUTBOX), "invoice_id", "alert_no", "balance_after"
    )
    assert alert_rows == [(3, 1, 110), (7, 2, 105)]
    assert collect_sorted_rows(snapshot.read("credit_alert_waiting"), "invoice_id") == [
        (None,)
    ]
    assert snapshot.read("credit_alert_invoices").count() == len(batch.rows[BILLS])


def test_balances_read_the_first_batch_once_and_later_ones_twice(runner_over):
    runner = runner_over(None)
    for invoice_id, expected_reads in ((1, 1), (2, 2)):
        _write_to_inbox(runner, _make_paid_invoice(invoice_id).rows)
        assert (
            _run_and_count_input_rows(live_tables.start_balances(runner))
            == 2 * expected_reads
        )


def test_balances_handle_empty_batches_nulls_and_duplicates(runner_over):
    # The invalid rows are synthetic test data.
    first_batch = (
        LedgerBuilder()
        .invoice(AR, 1, 1, 10)
        .invoice(AR, 2, None, None)
        .invoice(AR, None, 3, 7)
    )
    first_batch.payment(AR, 1, 6).payment(AR, 1, 6, payment_id=1).payment(AR, 1, None)
    second_batch = (
        LedgerBuilder()
        .invoice(AR, 1, 2, 12)
        .payment(AR, 2, 4, None)
        .payment(AR, None, 1)
    )
    second_batch.payment(AR, 1, 9, is_deleted=None).payment(
        AR, 1, 50, "2026-06-01", payment_id=None
    )
    runner = runner_over(None)
    for batch in (LedgerBuilder(), first_batch, second_batch):
        _write_to_inbox(runner, batch.rows)
        live_tables.start_balances(runner).awaitTermination()
    balances_df = runner.store.current().read(live_tables.LIVE_BALANCES)
    assert_same_rows(
        balances_df.drop("side", "days"),
        [
            (1, 2, 12, 3, 12, 0, date(2026, 7, 1)),
            (2, None, None, 1, 4, None, None),
            (None, 3, 7, 0, 0, 7, None),
            (None, None, None, 1, 1, None, None),
        ],
    )


class _FailAfterPublish(TableStore):
    def apply(self, *args, **kwargs):
        super().apply(*args, **kwargs)
        raise InterruptedError


@pytest.mark.parametrize(
    ("start", "tables"),
    [
        (
            feeds.start_intake,
            [ACCEPTED_SUBMISSIONS, REJECTED_SUBMISSIONS, "ar_invoices"],
        ),
        (
            feeds.start_netting,
            [ALLOCATIONS, REJECTED_REQUESTS, "ar_payments", "ap_payments"],
        ),
        (feeds.start_updates, [APPLIED_UPDATES, "ap_suppliers"]),
        (live_tables.start_balances, [live_tables.LIVE_BALANCES]),
        (live_tables.start_daily_cash, [live_tables.DAILY_CASH]),
        (alerts.start_credit_alerts, [alerts.ALERT_OUTBOX]),
    ],
)
def test_batch_replay_is_idempotent(spark, folder_of, runner_over, start, tables):
    builder = build_sample_ledger().submission().submission(amount="")
    builder.request("CUST-005", "SUPP-005").request("CUST-001", "SUPP-001")
    builder.update("ap_suppliers", "SUPP-001", new_email="new")
    builder.partner(AR, 6, credit_limit=1).invoice(AR, 7, 6, 2, created_at="2025-01-01")
    folder = folder_of(builder)
    runner = runner_over(folder)
    _write_to_inbox(runner, builder.rows)
    failing_runner = replace(
        runner, store=_FailAfterPublish(spark, runner.store.root, folder)
    )
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        start(failing_runner).awaitTermination()
    published_rows = [
        collect_sorted_rows(runner.store.current().read(table)) for table in tables
    ]
    assert all(published_rows)

    start(runner).awaitTermination()
    assert [
        collect_sorted_rows(runner.store.current().read(table)) for table in tables
    ] == published_rows


def test_backdated_payment_updates_daily_cash_after_restart(
    spark, folder_of, runner_over
):
    builder = build_sample_ledger()
    runner = runner_over(folder_of(builder))
    _write_to_inbox(runner, builder.rows)
    failing_runner = replace(runner, store=_FailAfterPublish(spark, runner.store.root))
    with pytest.raises(StreamingQueryException):
        live_tables.start_daily_cash(failing_runner).awaitTermination()

    builder.payment(AP, 1, 5, "2026-06-05", created_at="2026-07-27")
    _write_to_inbox(
        runner, {Table(AP, PAYMENTS): builder.rows[Table(AP, PAYMENTS)][-1:]}
    )
    live_tables.start_daily_cash(runner).awaitTermination()
    daily_cash_df = runner.store.current().read(live_tables.DAILY_CASH)
    corrected_df = daily_cash_df.where("payment_date = DATE '2026-06-05'")
    assert collect_sorted_rows(corrected_df, "cash_in", "cash_out", "late_entries") == [
        (40_000_000, 5, 1)
    ]
    assert daily_cash_df.count() == 4
