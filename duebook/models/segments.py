"""Cluster customers into segments by invoice volume, invoice size and payment history."""

from __future__ import annotations

from datetime import date
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, lit

from duebook.functions.money import sum_if
from duebook.ledger import Ledger
from duebook.operators.balances import filter_active_partners, aggregate_per_invoice
from duebook.plans.concurrency import run_concurrently
from duebook.plans.frames import conform_to_schema
from duebook.plans.scratch import materialize
from duebook.schema import ACCOUNT_KEY, AR

_FEATURES = ("late_share", "unpaid_share", "ln(invoice_count)", "ln(mean_total)")
# K-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 3


def customer_profiles(ledger: Ledger, day: date) -> DataFrame:
    """Summarize invoices due before ``day`` per customer: count, mean, late and unpaid shares."""
    receivables = ledger.only(AR)

    def is_unpaid_as_of(deadline: Column | date) -> Column:
        paid_amount = sum_if(col("payment_date") <= deadline, "paid_that_day")
        return (paid_amount < col("total_amount")).cast("int")

    profiles = (
        aggregate_per_invoice(
            receivables,
            late=is_unpaid_as_of(col("due_date")),
            unpaid=is_unpaid_as_of(day),
        )
        .where((col("due_date") < day) & (col("total_amount") > 0))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            count("*").alias("invoice_count"),
            (F.sum("total_amount").cast("double") / count("*")).alias("mean_total"),
            avg("late").alias("late_share"),
            avg("unpaid").alias("unpaid_share"),
        )
    )
    return filter_active_partners(profiles, receivables).withColumnRenamed(
        "partner_id", "customer_id"
    )


def customer_segments(ledger: Ledger, day: date, segments: int = 4) -> DataFrame:
    """Add a k-means ``segment_no`` to :func:`customer_profiles`. Segment 1 has the best payers."""
    profiles = materialize(customer_profiles(ledger, day))
    if profiles.isEmpty():
        segmented = profiles.withColumn("segment_no", lit(1))
    else:
        features = profiles.withColumn(
            "raw", array_to_vector(array(*map(expr, _FEATURES)))
        )
        scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        features = scaler.fit(features).transform(features)
        estimators = (
            KMeans(k=segments, seed=seed, tol=0.02)
            for seed in range(_NUM_INITIALIZATIONS)
        )
        models = run_concurrently(
            ledger.spark,
            *(partial(estimator.fit, features) for estimator in estimators),
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        lateness = [
            centroid[0] + centroid[1] for centroid in best_model.clusterCenters()
        ]
        segment_numbers = np.argsort(np.argsort(lateness)) + 1
        segmented = best_model.transform(features).withColumn(
            "segment_no", lit(segment_numbers.tolist())[col("prediction")]
        )
    return conform_to_schema(
        segmented,
        "customer_id bigint, invoice_count bigint, mean_total double, late_share double, "
        "unpaid_share double, segment_no bigint",
    )
