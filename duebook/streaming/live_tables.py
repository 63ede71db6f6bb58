"""Tables maintained incrementally from streams of ledger rows, regardless of arrival order."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from duebook.operators.running_balances import SETTLEMENTS_SCHEMA, merge_settlements
from duebook.plans.frames import union_by_name
from duebook.plans.scratch import materialize
from duebook.reports.cash import daily_cash
from duebook.schema import AR, INVOICE, INVOICES, PAYMENTS, SIDES, Table
from duebook.sources.store import Draft, Upsert
from duebook.streaming.runner import StreamRunner

LIVE_BALANCES = "live_balances"
DAILY_CASH = "daily_cash"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_CASH_STATE_PARTITIONS = 4


def start_balances(runner: StreamRunner, side: str = AR) -> StreamingQuery:
    """Start a stream that maintains ``live_balances``, including settlement days, for one side."""

    def upsert_balances(draft: Draft, batch_df: DataFrame, _: datetime) -> None:
        updated_df = merge_settlements(
            draft.read(LIVE_BALANCES, SETTLEMENTS_SCHEMA), batch_df
        )
        # An upsert scans its input several times, unless it creates the table.
        if LIVE_BALANCES in draft.tables:
            updated_df = materialize(updated_df)
        draft.write(Upsert(LIVE_BALANCES, updated_df, INVOICE))

    return runner.start(
        union_by_name(
            runner.read(Table(side, entity)) for entity in (INVOICES, PAYMENTS)
        ),
        upsert_balances,
    )


def start_daily_cash(runner: StreamRunner) -> StreamingQuery:
    """Start a stream that maintains ``daily_cash`` from both sides' payments.

    Spark's state store holds one row per calendar day, and each batch emits the days it updated.
    """

    def upsert_daily_cash(draft: Draft, batch_df: DataFrame, _: datetime) -> None:
        draft.write(Upsert(DAILY_CASH, materialize(batch_df), ["payment_date"]))

    # A stream opens one state store per shuffle partition of its session. The thousands that suit
    # a large ledger would be nearly all empty here, and each is checkpointed in every batch.
    shared_session = runner.store.spark
    stream_session = shared_session.newSession()
    for name, value in {
        **shared_session.conf.getAll,
        _SHUFFLE_PARTITIONS_KEY: _CASH_STATE_PARTITIONS,
    }.items():
        if stream_session.conf.isModifiable(name):
            stream_session.conf.set(name, value)
    payments = union_by_name(
        runner.read(Table(side, PAYMENTS), stream_session) for side in SIDES
    )
    return runner.start(daily_cash(payments), upsert_daily_cash)
