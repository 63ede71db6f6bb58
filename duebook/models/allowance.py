"""Estimate the bad debt allowance with a Markov chain over aging buckets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, map_from_arrays

from duebook.functions.aging import OPEN_BUCKETS, SETTLED
from duebook.functions.dates import Period
from duebook.functions.money import sum_if
from duebook.ledger import Ledger
from duebook.plans.frames import conform_to_schema, zero_fill
from duebook.plans.scratch import materialize
from duebook.reports.history import bucket_moves
from duebook.schema import MONEY_TOTAL

_STATES = (*OPEN_BUCKETS, SETTLED)


def bad_debt_allowance(ledger: Ledger, period: Period, months: int = 12) -> DataFrame:
    """Estimate how much of each aging bucket's period-end balance is unpaid after ``months``.

    Monthly transition probabilities are the relative frequencies of invoice transitions in the
    period. A bucket with no observed outgoing transitions is treated as an absorbing state.
    """
    transitions = materialize(bucket_moves(ledger, period))
    # Safe to collect: one row per bucket pair, at most 30 rows.
    counts = np.zeros((len(_STATES), len(_STATES)))
    by_bucket_pair = transitions.where("to_bucket IS NOT NULL").groupBy(
        "from_bucket", "to_bucket"
    )
    for from_bucket, to_bucket, count in by_bucket_pair.sum("invoice_count").collect():
        counts[_STATES.index(from_bucket), _STATES.index(to_bucket)] = count
    counts += np.diag(counts.sum(axis=1) == 0)
    transition_probs = np.linalg.matrix_power(
        counts / counts.sum(axis=1, keepdims=True), months
    )
    unpaid_probs = transition_probs[:-1, :-1].sum(axis=1).clip(0, 1)

    buckets = lit(list(OPEN_BUCKETS))
    probability = map_from_arrays(buckets, lit(unpaid_probs.tolist()))[
        col("aging_bucket")
    ]
    bucket_totals = transitions.groupBy(col("from_bucket").alias("aging_bucket")).agg(
        sum_if(isnotnull("to_bucket"), "invoice_count").alias("move_count"),
        sum_if(isnull("to_bucket"), "opening_amount").alias("open_amount"),
    )
    return conform_to_schema(
        zero_fill(bucket_totals, aging_bucket=buckets).withColumns(
            {
                "unpaid_probability": probability,
                "allowance": probability * col("open_amount"),
            }
        ),
        "aging_bucket string, move_count bigint, unpaid_probability double, "
        f"open_amount {MONEY_TOTAL}, allowance double",
    )
