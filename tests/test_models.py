"""Tests for model estimates, evaluated on held-out data."""

from __future__ import annotations

import math
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from duebook import AP, AR, read_ledger
from duebook.models import cashflow, lateness
from duebook.queries import forecasts, reports
from duebook.schema import INVOICES
from tests.books import LedgerBuilder, build_sample_ledger
from tests.comparing import assert_same_rows, load_duckdb, collect_sorted_rows

ELIGIBLE_INVOICES_CTE = """
    WITH invoices AS (
        SELECT * FROM ar_invoices
        WHERE NOT is_deleted
          AND customer_id IN (SELECT customer_id FROM ar_customers WHERE NOT is_deleted)
    ),
    payments AS (
        SELECT invoice_id, payment_date, amount_paid,
               sum(amount_paid) OVER (PARTITION BY invoice_id ORDER BY payment_date) AS paid
        FROM ar_payments WHERE NOT is_deleted
    ),
    outcomes AS (
        SELECT invoice_id, customer_id, invoice_date, due_date, total_amount,
               sum(if(payment_date <= due_date, amount_paid, 0)) AS paid_when_due,
               sum(if(payment_date <= due_date + 30, amount_paid, 0)) AS paid_in_grace,
               sum(if(payment_date <= '2026-04-30', amount_paid, 0)) AS paid_by_may,
               sum(if(payment_date <= '2026-07-27', amount_paid, 0)) AS paid_by_now,
               min(payment_date) FILTER (paid >= total_amount AND payment_date <= '2026-07-27')
                   AS settled_on
        FROM invoices LEFT JOIN payments USING (invoice_id)
        GROUP BY ALL
    )
"""
# Reference SQL for each model's output columns that hold observed values rather than estimates.
EXPECTED_FACTS_SQL = {
    forecasts.late_payment_risk: """
        SELECT invoice_id, customer_id, paid_in_grace < total_amount AS was_late
        FROM outcomes WHERE invoice_date > '2026-01-31' AND due_date <= '2026-06-26'""",
    forecasts.payment_date_forecast: """
        SELECT invoice_id, customer_id, settled_on - due_date AS actual_delay
        FROM outcomes WHERE invoice_date BETWEEN '2026-02-01' AND '2026-03-31'""",
    forecasts.customer_segments: """
        SELECT customer_id, count(*) AS invoice_count, avg(total_amount) AS mean_total,
               avg((paid_when_due < total_amount)::INT) AS late_share,
               avg((paid_by_now < total_amount)::INT) AS unpaid_share
        FROM outcomes WHERE due_date < '2026-07-27' AND total_amount > 0 GROUP BY ALL""",
    forecasts.open_items_cash_forecast: """
        SELECT week_no, coalesce(sum(amount_paid), 0) AS actual_amount
        FROM range(1, 9) AS weeks(week_no)
        LEFT JOIN (FROM outcomes JOIN payments USING (invoice_id)
                   WHERE invoice_date <= '2026-04-30' AND paid_by_may < total_amount)
               ON week_no = ceil((payment_date - DATE '2026-04-30') / 7)
        GROUP BY week_no""",
}


@pytest.fixture(params=["odd", "little", "empty"])
def hard_folder(request, odd_folder, empty_folder, folder_of):
    if request.param == "little":
        return folder_of(
            build_sample_ledger().invoice(AR, 9, 1, 5, "2025-01-01", "2025-02-01")
        )
    return odd_folder if request.param == "odd" else empty_folder


def _assert_estimates_are_finite(result):
    estimate_columns = [
        name for name, type_name in result.dtypes if type_name == "double"
    ]
    assert all(
        math.isfinite(value)
        for row in collect_sorted_rows(result, *estimate_columns)
        for value in row
    )


@pytest.mark.parametrize("query", EXPECTED_FACTS_SQL)
def test_actuals_are_exact_and_estimates_finite_on_edge_case_data(
    spark, hard_folder, query
):
    result = query(spark, hard_folder)
    _assert_estimates_are_finite(result)
    receivables = (
        result.where(col("side") == AR) if "side" in result.columns else result
    )
    with load_duckdb(hard_folder) as conn:
        expected = conn.sql(ELIGIBLE_INVOICES_CTE + EXPECTED_FACTS_SQL[query])
        assert_same_rows(receivables.select(*expected.columns), expected.fetchall())


def test_late_payment_risk_meets_auc_and_calibration_thresholds(spark, data_folder):
    scored = forecasts.late_payment_risk(spark, data_folder("sf0.1")).toPandas()
    late_ranks = scored.late_probability.rank()[scored.was_late]
    area_under_roc = (late_ranks.mean() - (len(late_ranks) + 1) / 2) / (
        ~scored.was_late
    ).sum()
    assert area_under_roc >= 0.68
    assert abs(scored.late_probability.mean() - scored.was_late.mean()) <= 0.05


def test_predicted_delays_beat_due_date_baseline(spark, data_folder):
    settled = (
        forecasts.payment_date_forecast(spark, data_folder("sf0.01"))
        .toPandas()
        .dropna()
    )
    mae = (settled.predicted_delay - settled.actual_delay).abs().mean()
    assert mae <= 0.85 * settled.actual_delay.abs().mean()


def test_cash_forecast_tracks_actual_payments(spark, data_folder):
    weekly_forecast = forecasts.open_items_cash_forecast(
        spark, data_folder("sf0.1")
    ).toPandas()
    for _, side_forecast in weekly_forecast.sort_values("week_no").groupby("side"):
        actual = side_forecast.actual_amount.astype(float)
        assert (
            side_forecast.forecast_amount - actual
        ).cumsum().abs().max() <= 0.2 * actual.sum()


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (lateness.late_payment_risk, ["invoice_id", "late_probability"]),
        (lateness.payment_date_forecast, ["invoice_id", "predicted_delay"]),
        (cashflow.open_items_forecast, ["side", "week_no", "forecast_amount"]),
    ],
)
def test_future_payments_and_status_do_not_leak_into_predictions(
    spark, data_folder, model, columns
):
    ledger = read_ledger(spark, data_folder("sf0.001"))
    cutoff = date(2026, 1, 20)
    as_of_ledger = ledger.paid_by(cutoff).with_rows(
        INVOICES, ledger.invoices.drop("status", "updated_at")
    )
    full_rows, as_of_rows = (
        collect_sorted_rows(model(source, cutoff), *columns)
        for source in (ledger, as_of_ledger)
    )
    assert [row[-1] for row in full_rows] == pytest.approx(
        [row[-1] for row in as_of_rows]
    )


def test_segments_are_compact_and_ordered_by_payment_history(spark, data_folder):
    customers = forecasts.customer_segments(spark, data_folder("sf0.01")).toPandas()
    features = customers[["late_share", "unpaid_share"]].join(
        np.log(customers[["invoice_count", "mean_total"]])
    )
    scaled = (features - features.mean()) / features.std()
    segments = scaled.groupby(customers.segment_no)
    within_cluster_sse = ((scaled - segments.transform("mean")) ** 2).to_numpy().sum()
    assert list(segments.groups) == [1, 2, 3, 4]
    assert within_cluster_sse <= 0.6 * (scaled**2).to_numpy().sum()
    assert segments.mean().eval("late_share + unpaid_share").is_monotonic_increasing


def test_injected_anomalies_rank_first_with_correct_reason(spark, folder_of):
    anomalies = {10: "AMOUNT", 21: "TERMS", 32: "PAYMENT_TIMING", 43: "METHOD"}
    rng, builder = Random(9), LedgerBuilder()
    for supplier in range(5):
        builder.partner(AP, supplier)
    for invoice_id in range(400):
        supplier = invoice_id % 5
        anomaly_type = anomalies.get(invoice_id)
        total = (
            rng.randint(80, 120)
            * 10**supplier
            * (100 if anomaly_type == "AMOUNT" else 1)
        )
        due = date(2026, 6, 1) + timedelta(
            200 if anomaly_type == "TERMS" else rng.randint(28, 32)
        )
        paid_on = due + timedelta(
            150 if anomaly_type == "PAYMENT_TIMING" else rng.randint(-3, 3)
        )
        method = (
            "Cash" if anomaly_type == "METHOD" or supplier == 4 else "Bank Transfer"
        )
        builder.invoice(AP, invoice_id, supplier, total, due=due)
        builder.payment(AP, invoice_id, total, paid_on, payment_method=method)
    scores = forecasts.payables_anomaly_scores(spark, folder_of(builder))
    assert (
        dict(
            collect_sorted_rows(
                scores.where("rank_no <= 4"), "invoice_id", "main_reason"
            )
        )
        == anomalies
    )


def test_most_amount_outliers_rank_in_top_percentile(spark, data_folder):
    scores = (
        forecasts.payables_anomaly_scores(spark, data_folder("sf0.1"))
        .toArrow()
        .to_pandas()
    )
    amounts = scores.total_amount.astype(float)
    is_outlier = amounts >= 50 * amounts.groupby(scores.supplier_id).transform("median")
    in_top_percentile = scores.rank_no <= len(scores) / 100
    assert in_top_percentile[is_outlier].mean() > 0.5
    assert (
        scores.main_reason[in_top_percentile].value_counts(normalize=True).max() < 0.5
    )


def test_anomaly_scores_are_finite_on_edge_case_data(spark, hard_folder):
    _assert_estimates_are_finite(forecasts.payables_anomaly_scores(spark, hard_folder))


@pytest.mark.parametrize("scale", ["sf0.1", None])
def test_active_partner_estimates_are_close_to_exact_counts(
    spark, data_folder, odd_folder, scale
):
    folder = data_folder(scale) if scale else odd_folder
    estimates = collect_sorted_rows(reports.active_partners_estimate(spark, folder))
    assert len(estimates) == 2 * 757
    with load_duckdb(folder) as conn:
        for side, role in ((AR, "customer"), (AP, "supplier")):
            invoices = conn.sql(f"FROM {side}_invoices WHERE NOT is_deleted").df()
            for _, day, invoice_count, *partner_estimates in (
                row for row in estimates if row[0] == side
            ):
                age = (np.datetime64(day) - invoices.invoice_date).dt.days
                assert invoice_count == age.between(0, 89).sum()
                for estimate, days in zip(partner_estimates, (30, 90)):
                    exact_count = invoices[f"{role}_id"][
                        age.between(0, days - 1)
                    ].nunique()
                    assert abs(estimate - exact_count) <= 0.05 * exact_count
