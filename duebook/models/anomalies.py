"""Multivariate anomaly scoring for supplier invoices, based on invoice and payment features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    percentile_approx,
    struct,
)

from duebook.functions.money import zero_if_null
from duebook.ledger import Ledger
from duebook.operators.balances import filter_active_partners
from duebook.plans.frames import conform_to_schema
from duebook.plans.joins import lookup_join
from duebook.plans.scratch import materialize
from duebook.plans.windows import with_window_measures, row_number
from duebook.schema import AP, BANK_TRANSFER, INVOICE, MONEY, PAYMENT_METHODS

_OTHER_METHODS = [method for method in PAYMENT_METHODS if method != BANK_TRANSFER]
# (reason code, feature expression) pairs; the top contributor's reason is reported. Payment
# features are null for invoices with no payments, and are then treated as zero deviation.
_FEATURES = (
    ("AMOUNT", "log1p(abs(total_amount))"),
    ("TERMS", "datediff(due_date, invoice_date)"),
    ("ENTRY_TIMING", "asinh(datediff(created_at, invoice_date))"),
    ("PAYMENT_TIMING", "datediff(first_payment_date, due_date)"),
    ("PAID_SHARE", "log1p(abs(try_divide(double(paid_amount), total_amount)))"),
    ("INSTALMENTS", "ln(payment_count)"),
    *(("METHOD", f"method_shares[{n}]") for n in range(len(_OTHER_METHODS))),
)
_FEATURE_COLUMNS = [f"trait_{n}" for n in range(len(_FEATURES))]
# Pseudo-count of invoices used to smooth each supplier's mean towards the global mean.
_PRIOR_INVOICES = 3
# Each feature is scaled by this quantile of its absolute deviations, subject to this minimum scale.
_USUAL_SHARE, _LEAST_UNIT = 0.998, 0.05
# An invoice that is too low puts less money at risk than one that is too high by the same factor.
_LOW_AMOUNT_WEIGHT = 0.5


def payables_anomaly_scores(ledger: Ledger) -> DataFrame:
    """Return each supplier invoice with its ``anomaly_score``, ``rank_no`` and ``main_reason``.

    Each feature is centered on the supplier's other invoices and scaled by a high quantile of the
    absolute deviations. All features then exceed 1 equally rarely, regardless of tail shape, so
    none dominates. The score is the L2 norm of the resulting vector, which is high for either one
    extreme deviation or several large ones.
    """
    deviations = materialize(
        _leave_one_out_deviations(materialize(_extract_features(ledger.only(AP))))
    )
    scales = deviations.agg(
        *(percentile_approx(F.abs(name), _USUAL_SHARE) for name in _FEATURE_COLUMNS)
    ).first()

    terms_by_reason: dict[str, list[str]] = {}
    for (reason, _), name, scale in zip(_FEATURES, _FEATURE_COLUMNS, scales):
        weight = f"IF({name} < 0, {_LOW_AMOUNT_WEIGHT}, 1)" if reason == "AMOUNT" else 1
        scaled = f"{weight} * {name} / {max(scale or 0, _LEAST_UNIT):.3e}"
        terms_by_reason.setdefault(reason, []).append(f"pow({scaled}, 2)")
    contributions = deviations.withColumns(
        {
            reason: F.expr(f"greatest(0, {', '.join(terms)})")
            for reason, terms in terms_by_reason.items()
        }
    )
    top_contributor = greatest(
        *(
            struct(col(reason).alias("share"), lit(reason).alias("reason"))
            for reason in terms_by_reason
        )
    )
    score = F.round(F.expr(f"sqrt({' + '.join(terms_by_reason)})"), 4)
    scored = contributions.select(
        "invoice_id",
        "invoice_number",
        col("partner_id").alias("supplier_id"),
        "total_amount",
        score.alias("anomaly_score"),
        (-score).alias("highest_first"),
        top_contributor["reason"].alias("main_reason"),
    )
    return conform_to_schema(
        with_window_measures(
            materialize(scored),
            [],
            ["highest_first", "invoice_id"],
            rank_no=row_number(),
        ),
        f"invoice_id bigint, invoice_number string, supplier_id bigint, total_amount {MONEY}, "
        "anomaly_score double, rank_no bigint, main_reason string",
    )


def _extract_features(payables: Ledger) -> DataFrame:
    method_shares = (
        avg((col("payment_method") == m).cast("int")) for m in _OTHER_METHODS
    )
    payment_stats = payables.live.payments.groupBy(*INVOICE).agg(
        count("*").alias("payment_count"),
        F.sum("amount_paid").alias("paid_amount"),
        F.min("payment_date").alias("first_payment_date"),
        array(*method_shares).alias("method_shares"),
    )
    invoices = payables.live.invoices.join(payment_stats, INVOICE, "left")
    return filter_active_partners(invoices, payables).selectExpr(
        "invoice_id",
        "invoice_number",
        "partner_id",
        "total_amount",
        *(
            f"CAST({expr} AS double) AS {name}"
            for (_, expr), name in zip(_FEATURES, _FEATURE_COLUMNS)
        ),
    )


def _leave_one_out_deviations(features: DataFrame) -> DataFrame:
    """Subtract the supplier's smoothed leave-one-out mean from each feature."""
    global_means = features.agg(
        *(zero_if_null(avg(name)).alias(name) for name in _FEATURE_COLUMNS)
    ).first()
    supplier_stats = features.groupBy("partner_id").agg(
        *(F.sum(name).alias(f"{name}_sum") for name in _FEATURE_COLUMNS),
        *(count(name).alias(f"{name}_count") for name in _FEATURE_COLUMNS),
    )

    def compute_deviation(name: str) -> Column:
        value = col(name)
        smoothed_sum = col(f"{name}_sum") - value + _PRIOR_INVOICES * global_means[name]
        return zero_if_null(
            value - smoothed_sum / (col(f"{name}_count") - 1 + _PRIOR_INVOICES)
        )

    return (
        lookup_join(features, supplier_stats, ["partner_id"], "inner")
        .withColumns({name: compute_deviation(name) for name in _FEATURE_COLUMNS})
        .select(*features.columns)
    )
