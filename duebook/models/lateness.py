"""Predict whether, and by how much, a new customer invoice will be paid late.

Both models use the invoice's payment terms, amount and customer history as features. To prevent
target leakage, training invoices use the history as of the start of their month, just as new
invoices use only the history up to the cutoff.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    greatest,
    isnotnull,
    lit,
    stddev,
    when,
)

from duebook.functions.dates import month_start
from duebook.functions.money import zero_if_null, sum_if
from duebook.ledger import Ledger
from duebook.operators.balances import (
    first_fully_paid_date,
    aggregate_per_invoice,
    with_partner,
)
from duebook.plans.frames import conform_to_schema, union_by_name
from duebook.plans.joins import lookup_join
from duebook.plans.scratch import materialize
from duebook.schema import AR

LATE_AFTER_DAYS = 30
# A few invoices are settled many months late; unclipped, they would dominate a customer's mean.
_DELAY_CLIP_DAYS = 60

# Smoothing constants in the denominators shrink short histories towards the average customer.
_FEATURES = (
    "ln((late_before + 0.5) / (judged_before - late_before + 1.5))",
    "late_before / (judged_before + 2)",
    "1 / (judged_before + 2)",
    "delay_before / (settled_before + 1)",
    "1 / (settled_before + 1)",
    "datediff(due_date, invoice_date)",
    "log1p(abs(total_amount))",
    "credit_limit > 0",
)


def _build_examples(ledger: Ledger, cutoff: date) -> DataFrame:
    """Return invoices with ``features``, labels, and label observation dates up to ``cutoff``."""
    receivables = ledger.only(AR)
    deadline = date_add("due_date", LATE_AFTER_DAYS)
    paid_by_deadline = sum_if(col("payment_date") <= deadline, "paid_that_day")
    outcomes = aggregate_per_invoice(
        receivables,
        settled_on=first_fully_paid_date(),
        was_late=paid_by_deadline < col("total_amount"),
    )

    def get_observation_date(event_date: Column | str) -> Column:
        observation_date = greatest("invoice_date", event_date)
        return when(observation_date <= cutoff, observation_date)

    # Assign post-cutoff invoices to the month after the cutoff so they join to the full history.
    feature_date = when(col("invoice_date") <= cutoff, col("invoice_date")).otherwise(
        add_months(lit(cutoff), 1)
    )
    invoices = materialize(
        with_partner(outcomes, receivables, "credit_limit").withColumns(
            {
                "customer_id": col("partner_id"),
                "month": month_start(feature_date),
                "delay": datediff("settled_on", "due_date"),
                "judged_since": get_observation_date(deadline),
                "settled_since": when(
                    isnotnull("settled_on"), get_observation_date("settled_on")
                ),
            }
        )
    )
    features = array(*(expr(feature).cast("double") for feature in _FEATURES))
    examples = lookup_join(
        invoices, _customer_outcome_history(invoices), ["customer_id", "month"], "inner"
    )
    return materialize(examples).withColumn("features", array_to_vector(features))


def _customer_outcome_history(invoices: DataFrame) -> DataFrame:
    """Return running totals per customer and month of the outcomes observed before that month."""
    clipped_delay = expr(
        f"greatest(least(delay, {_DELAY_CLIP_DAYS}), -{_DELAY_CLIP_DAYS})"
    )
    events = union_by_name(
        [
            invoices.select("customer_id", "month"),
            invoices.where("judged_since IS NOT NULL").select(
                "customer_id",
                month_start("judged_since").alias("month"),
                lit(1).alias("judged"),
                col("was_late").cast("int").alias("late"),
            ),
            invoices.where("settled_since IS NOT NULL").select(
                "customer_id",
                month_start("settled_since").alias("month"),
                lit(1).alias("settled"),
                clipped_delay.alias("delay"),
            ),
        ]
    )
    prior_months_window = (
        Window.partitionBy("customer_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return events.groupBy("customer_id", "month").agg(
        *(
            zero_if_null(F.sum(F.sum(name)).over(prior_months_window))
            .cast("double")
            .alias(f"{name}_before")
            for name in ("judged", "late", "settled", "delay")
        )
    )


def late_payment_risk(
    ledger: Ledger, cutoff: date, due_by: date | None = None
) -> DataFrame:
    """Predict the probability that each invoice dated after ``cutoff`` is unpaid 30 days past due.

    ``was_late`` is the actual outcome in the ledger. Use ``due_by`` to keep only the invoices
    whose outcome is final.
    """
    examples = _build_examples(ledger, cutoff)
    train_df = examples.where("judged_since IS NOT NULL").withColumn(
        "label", col("was_late").cast("double")
    )
    scoring_df = examples.where(col("invoice_date") > cutoff)
    if due_by:
        scoring_df = scoring_df.where(col("due_date") <= due_by)
    train_count, late_count = train_df.agg(count("*"), count_if("was_late")).first()
    if 0 < late_count < train_count:
        scoring_df = (
            LogisticRegression(regParam=1e-3, tol=1e-5)
            .fit(train_df)
            .transform(scoring_df)
        )
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((late_count + 1) / (train_count + 2))
    return conform_to_schema(
        scoring_df.withColumn("late_probability", probability),
        "invoice_id bigint, customer_id bigint, was_late boolean, late_probability double",
    )


def payment_date_forecast(
    ledger: Ledger, cutoff: date, dated_by: date | None = None
) -> DataFrame:
    """Predict days from due date to settlement for invoices dated in ``(cutoff, dated_by]``.

    ``actual_delay`` comes from the ledger and is null for unsettled invoices. Huber loss keeps a
    few very late settlements from biasing every prediction. No model is fitted if the training
    delays are all equal or there are none; the prediction is then that delay or 0, respectively.
    """
    examples = _build_examples(ledger, cutoff)
    train_df = examples.where("settled_since IS NOT NULL")
    scoring_df = examples.where(col("invoice_date") > cutoff)
    if dated_by:
        scoring_df = scoring_df.where(col("invoice_date") <= dated_by)
    mean_delay, stddev_delay = train_df.agg(avg("delay"), stddev("delay")).first()
    if stddev_delay:
        model = LinearRegression(
            labelCol="delay", loss="huber", epsilon=1.1, tol=1e-5
        ).fit(train_df)
        scoring_df = model.transform(scoring_df)
    else:
        scoring_df = scoring_df.withColumn("prediction", lit(mean_delay or 0.0))
    return conform_to_schema(
        scoring_df.withColumnsRenamed(
            {"delay": "actual_delay", "prediction": "predicted_delay"}
        ),
        "invoice_id bigint, customer_id bigint, actual_delay bigint, predicted_delay double",
    )
