"""Tests for full loads and integrity checks on a stored ledger."""

from __future__ import annotations

from pyspark.sql.functions import lit

from duebook import AP, AR, Ledger, TableStore, read_ledger
from duebook.jobs.loading import LOAD_OUTCOMES, load_ledger, reset_ledger
from duebook.operators.quality import find_ledger_violations, with_defaults
from duebook.queries.audit import ledger_integrity
from duebook.schema import ENTITIES, INVOICES, PARTNERS, PAYMENTS, TABLES
from duebook.sources.files import read_load_lines
from tests.books import NOW, LedgerBuilder, build_sample_ledger
from tests.comparing import collect_sorted_rows, collect_sorted_values


def test_reset_empties_all_tables_and_preserves_schemas(folder_of, store_of):
    version = store_of(folder_of(build_sample_ledger())).apply(reset_ledger)
    for table in TABLES:
        df = version.read(table.name)
        assert df.dtypes == [(name, field.type) for name, field in table.fields.items()]
        assert df.isEmpty()


def test_parent_rejection_cascades_to_child_rows(spark, folder_of, store_of):
    builder = build_sample_ledger()
    builder.line(PARTNERS, partner_id=1, partner_code="A", credit_limit=-1)
    builder.line(PARTNERS, partner_id=2, partner_code="a", is_deleted=True)
    builder.line(PARTNERS, partner_id=3, partner_code="A ")
    builder.line(PARTNERS, partner_id=3, partner_code="B")
    builder.line(PARTNERS, AP, partner_id=2, partner_code="A", credit_limit=-1)
    for number in (1, 2, 3):
        builder.line(
            INVOICES, invoice_id=number, invoice_number=str(number), partner_id=number
        )
        builder.line(
            PAYMENTS, payment_id=number, payment_number=str(number), invoice_id=number
        )
    folder = folder_of(builder)
    version = store_of(folder).apply(load_ledger, read_load_lines(spark, folder), NOW)

    outcome_columns = ("line_id", "outcome", "broken_rule")
    assert collect_sorted_rows(version.read("refused_partners"), *outcome_columns) == [
        (1, "INVALID", "RANGE:credit_limit"),
        (3, "DUPLICATE", "UNIQUE:partner_code"),
        (4, "DUPLICATE", "UNIQUE:partner_id"),
    ]
    expected_orphans = [(line_id, "ORPHAN", "PARENT:invoice_id") for line_id in (1, 3)]
    assert (
        collect_sorted_rows(version.read("refused_payments"), *outcome_columns)
        == expected_orphans
    )
    assert collect_sorted_rows(version.ledger().partners, "side", "partner_id") == [
        (AP, 2),
        (AR, 2),
    ]
    assert collect_sorted_rows(
        version.ledger().payments, "payment_id", "created_at"
    ) == [(2, NOW)]


def test_edge_case_load_satisfies_constraints_and_is_idempotent(
    spark, odd_folder, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    lines = read_load_lines(spark, odd_folder)
    first_version, second_version = (
        store.apply(load_ledger, lines, NOW) for _ in range(2)
    )
    assert find_ledger_violations(second_version.ledger()).isEmpty()
    loaded_sources = collect_sorted_values(
        second_version.read(LOAD_OUTCOMES).where("outcome = 'LOADED'"), "source_table"
    )
    for entity in ENTITIES:
        rows = collect_sorted_rows(second_version.ledger().rows(entity))
        assert rows == collect_sorted_rows(first_version.ledger().rows(entity))
        assert len(rows) == loaded_sources.count(f"load_{entity.name}") > 0


def test_missing_columns_get_default_values(spark):
    partial_df = spark.range(1).select(
        lit(AR).alias("side"), lit(None).alias("is_deleted")
    )
    ledger = with_defaults(Ledger(lambda _: partial_df))
    assert collect_sorted_rows(
        ledger.invoices, "tax_amount", "status", "is_deleted"
    ) == [(0, "Unpaid", None)]


def test_integrity_check_detects_every_violation_type(spark, folder_of):
    builder = (
        LedgerBuilder()
        .partner(AR, 1, phone="1" * 21)
        .partner(AR, 2, partner_code="cust-001 ")
    )
    builder.invoice(AR, 1, 1, 5, due="2026-01-01", status="paid").invoice(AP, 1, 1, 5)
    builder.payment(AR, 1, 0, created_at=None)
    folder = folder_of(builder)
    summary_df = ledger_integrity(spark, folder).where("table_name = 'ar_customers'")
    rule_metrics = {
        rule: metrics for _, rule, *metrics in collect_sorted_rows(summary_df)
    }
    assert (rule_metrics["UNIQUE"], rule_metrics["WIDTH"], rule_metrics["RANGE"]) == (
        [2, 1],
        [1, 1],
        [0, None],
    )
    assert collect_sorted_rows(find_ledger_violations(read_ledger(spark, folder))) == [
        ("ap_invoices", 1, "supplier_id", "PARENT"),
        ("ar_customers", 1, "customer_code", "UNIQUE"),
        ("ar_customers", 1, "phone", "WIDTH"),
        ("ar_customers", 2, "customer_code", "UNIQUE"),
        ("ar_invoices", 1, "due_date", "DATE_ORDER"),
        ("ar_invoices", 1, "status", "ALLOWED_VALUE"),
        ("ar_payments", 1, "amount_paid", "RANGE"),
        ("ar_payments", 1, "created_at", "REQUIRED"),
    ]
