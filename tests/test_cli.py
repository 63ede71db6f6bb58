"""End-to-end CLI tests, from store initialization through reminders and export."""

from __future__ import annotations

import inspect
import re

import pytest

from duebook import TableStore
from duebook.cli import main
from duebook.cli.reading import CURRENT_REPORTS, AS_OF_REPORTS, PERIOD_REPORTS
from duebook.schema import INVOICES, PARTNERS
from duebook.sources.outbox import OVERDUE_NOTICES, Outbox
from tests.books import NOW, TODAY, LedgerBuilder, build_sample_ledger
from tests.comparing import collect_sorted_rows, collect_sorted_values


@pytest.fixture
def duebook(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_daily_workflow_end_to_end(spark, duebook, folder_of, tmp_path, capsys):
    folder = folder_of(
        build_sample_ledger().submission().request("CUST-005", "SUPP-005")
    )
    store_path = tmp_path / "store"
    template_path = tmp_path / "notice.html"
    template_path.write_text("{invoice_number} {remaining_amount}")
    submissions_path = f"{folder}/invoice_submissions.parquet"
    commands = [
        ("init", store_path, "--tables", folder),
        ("ingest", store_path, submissions_path, "--now", NOW, "--run-id", "monday"),
        ("ingest", store_path, submissions_path, "--now", NOW, "--run-id", "monday"),
        ("net", store_path, f"{folder}/netting_requests.parquet", "--now", NOW),
        (
            "report",
            store_path,
            "--code",
            "CUST-001",
            "--day",
            TODAY,
            "--output",
            tmp_path / "report",
        ),
        (
            "remind",
            store_path,
            tmp_path / "outbox",
            "--day",
            TODAY,
            "--template",
            template_path,
        ),
        ("export", store_path, tmp_path / "csv"),
        ("init", tmp_path / "copy", "--csv", tmp_path / "csv"),
        ("verify", tmp_path / "copy"),
        ("sql", tmp_path / "copy", "SELECT sum(remaining_amount) FROM v_ar_aging"),
    ]
    assert [duebook(*command) for command in commands] == [0] * len(commands)

    assert "224000110.00" in capsys.readouterr().out
    assert TableStore(spark, str(store_path)).current().number == 3
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert collect_sorted_rows(report_df, "line_no", "invoice_number") == [
        (1, "AR-1"),
        (2, "AR-5"),
        (3, "NEW-1"),
    ]
    notices_df = Outbox(spark, f"{tmp_path}/outbox").read(OVERDUE_NOTICES, TODAY)
    assert collect_sorted_values(notices_df, "body_html")[-1] == "AR-6 55000000.00"


def test_failed_load_logs_error_and_leaves_ledger_unchanged(
    spark, duebook, folder_of, tmp_path, caplog
):
    builder = LedgerBuilder().line(PARTNERS, partner_id=1, partner_code="A")
    folder = folder_of(
        builder.line(INVOICES, invoice_id=1, invoice_number="1", partner_id=1)
    )
    assert duebook("init", tmp_path) == duebook("load", tmp_path, folder) == 0

    with open(f"{folder}/load_payments.parquet", "w") as corrupt_file:
        corrupt_file.write("deliberately not Parquet")
    assert duebook("load", tmp_path, folder) == 1
    assert "load failed" in caplog.text
    current_version = TableStore(spark, str(tmp_path)).current()
    assert (current_version.number, current_version.read("ar_invoices").count()) == (
        2,
        1,
    )


def test_verify_fails_on_constraint_violations(duebook, odd_folder):
    assert duebook("verify", odd_folder) == 1


def test_net_pair_succeeds_or_logs_rejection_reason(
    duebook, folder_of, tmp_path, caplog, capsys
):
    store_path = tmp_path / "store"
    assert (
        duebook("init", store_path, "--tables", folder_of(build_sample_ledger())) == 0
    )
    assert duebook("net-pair", store_path, "CUST-001", "SUPP-001") == 1
    assert "TAX_CODE_MISMATCH" in caplog.text
    assert (
        duebook("net-pair", store_path, "CUST-005", "SUPP-005", "--day", "2026-07-01")
        == 0
    )
    assert duebook("offsets", store_path) == 0
    assert re.search(
        "NETTING-CUST-005-SUPP-005-20260701.*BALANCED", capsys.readouterr().out
    )
    assert duebook("compact", store_path) == duebook("compare", store_path, 1, 3) == 0
    assert re.search(r"ap_invoices\|5 .*status.*Unpaid.*Paid", capsys.readouterr().out)


def test_report_signatures_match_cli_arguments():
    for arg_count, reports in (
        (1, CURRENT_REPORTS),
        (2, AS_OF_REPORTS),
        (2, PERIOD_REPORTS),
    ):
        for report_fn, _ in reports.values():
            bound = inspect.signature(report_fn).bind(*[None] * arg_count)
            assert ("period" in bound.arguments) == (reports is PERIOD_REPORTS)


def test_runs_as_of_and_period_reports(duebook, folder_of, capsys):
    folder = folder_of(build_sample_ledger())
    assert duebook("summary", folder, "--day", TODAY) == 0
    assert "301000000.00" in capsys.readouterr().out
    assert duebook("daily", folder, "--since", TODAY, "--day", TODAY) == 0
    assert "171508800.00" in capsys.readouterr().out
