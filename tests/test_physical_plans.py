"""Tests for physical plans: pruned scans, no Python UDFs, and hot keys split across tasks."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from duebook import read_ledger
from duebook.jobs.maintenance import apply_updates
from duebook.operators.intake import validate_submissions
from duebook.operators.quality import find_unique_violations
from duebook.plans import joins, windows
from duebook.queries import aging as aging_queries
from duebook.queries import audit, intake, netting, reports
from duebook.reports.differences import diff_versions
from duebook.reports.history import month_end_trend
from duebook.schema import INVOICES, SUBMISSIONS, TABLES
from duebook.sources.files import read_load_lines, read_table
from duebook.sources.store import attach_ledger
from tests.comparing import collect_sorted_rows

# The thresholds of a large cluster, scaled down to the size of the test tables.
LARGE_INPUT_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "1m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def get_executed_plan(df):
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


def _add_hot_key(df, id_column, column, value):
    """Set `column` to `value` in a third of the rows and repartition to simulate many input files."""
    skewed_key = when(col(id_column) % 3 == 0, value).otherwise(col(column))
    return df.withColumn(column, skewed_key).repartition(8).checkpoint()


@pytest.mark.parametrize(
    "query",
    [
        aging_queries.ap_due_soon,
        aging_queries.customer_aging_report,
        netting.netting_outcomes,
    ],
)
def test_prefiltering_does_not_change_results(spark, odd_folder, monkeypatch, query):
    expected = collect_sorted_rows(query(spark, odd_folder))
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    assert collect_sorted_rows(query(spark, odd_folder)) == expected


def test_due_soon_date_filter_is_pushed_down(spark, data_folder, plan_of):
    plan = plan_of(aging_queries.ap_due_soon(spark, data_folder("sf0.01")))
    assert (
        "GreaterThanOrEqual(due_date,2026-07-27), LessThanOrEqual(due_date,2026-08-01)"
        in plan
    )


def test_top_customers_limit_is_applied_before_shuffle(spark, data_folder, plan_of):
    plan = plan_of(reports.top_overdue_customers(spark, data_folder("sf0.01")))
    assert re.search("WindowGroupLimit .*, 20, Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        intake.intake_validate,
        netting.netting_pairs,
        reports.daily_open_balance,
        reports.overpayment_reallocation,
        audit.duplicate_bill_suspects,
        audit.similar_partner_names,
    ],
)
def test_plan_has_no_python_udfs_cartesian_or_nested_loop_joins(
    spark, data_folder, plan_of, query
):
    assert not re.search(
        "Python|Cartesian|NestedLoop", plan_of(query(spark, data_folder("sf0.01")))
    )


def test_skewed_invoice_number_is_split_across_tasks(
    spark, data_folder, configure, plan_of
):
    configure(LARGE_INPUT_CONF)
    folder = data_folder("sf0.1")
    submissions = _add_hot_key(
        read_table(spark, folder, SUBMISSIONS), "submission_id", "invoice_number", "X"
    )
    configure({"spark.sql.adaptive.skewJoin.enabled": "false"})
    validated = validate_submissions(read_ledger(spark, folder), submissions)
    rows_per_partition = Counter(
        partition_id
        for partition_id, invoice_number in collect_sorted_rows(
            validated, spark_partition_id(), "invoice_number"
        )
        if invoice_number == "X"
    )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 8

    configure({"spark.sql.adaptive.skewJoin.enabled": "true"})
    lines = read_load_lines(spark, folder)
    lines = lines.with_rows(
        INVOICES, _add_hot_key(lines.invoices, "line_id", "invoice_number", "X")
    )
    configure({"spark.sql.shuffle.partitions": "128"})
    assert "skew=true" in plan_of(find_unique_violations(lines))


@pytest.mark.parametrize("groups", [["team"], []])
def test_slice_aggregates_are_merged_in_parallel(spark, tiny_slices, plan_of, groups):
    df = spark.range(2000).selectExpr("id", "id % 2 AS team")
    plan = plan_of(
        windows.with_window_measures(df, groups, ["id"], place=windows.row_number())
    )
    assert "Coalesce 1" not in plan
    assert re.search(
        r"Exchange .*\n.*HashAggregate\(keys=\[_slice.*functions=\[sum", plan
    )


def test_version_diff_scans_once_and_joins_flat_columns(odd_folder, store_of, plan_of):
    store = store_of(None)
    old, new = (store.apply(attach_ledger, odd_folder) for _ in range(2))
    plan = plan_of(diff_versions(old, new))
    assert plan.count("FileScan") == 2 * len(TABLES)
    assert not re.search(r"Project .*struct\(", plan)
