"""Replay stored tables through a stream, to backfill it or to compare it with the batch job."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from duebook.plans.concurrency import run_concurrently
from duebook.plans.frames import union_by_name
from duebook.schema import Feed, Table
from duebook.sources.store import Version
from duebook.streaming.runner import StreamRunner


def replay(
    runner: StreamRunner,
    start_query: Callable[[StreamRunner], StreamingQuery],
    tables: Mapping[Feed | Table, DataFrame],
    arrival_order: Column,
    num_batches: int = 3,
) -> Version:
    """Write all rows to the inbox in batches, ordered by the integer column ``arrival_order``.

    After each batch, the stream is started from its checkpoint and runs until it has caught up.
    """
    if runner.interval:
        raise ValueError("a replay needs a runner that stops when it has caught up")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    arrivals = union_by_name(
        df.select(arrival_order.alias("arrival")) for df in tables.values()
    )
    (upper_bounds,) = arrivals.agg(percentile_approx("arrival", quantiles, 100)).first()
    assigned_batch = sum(
        ((arrival_order > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
        lit(0),
    )

    def write_batch(source: Feed | Table, batch_index: int) -> None:
        tables[source].where(assigned_batch == batch_index).write.parquet(
            runner.folder(source), mode="append"
        )

    for batch_index in range(num_batches):
        run_concurrently(
            runner.store.spark,
            *(partial(write_batch, source, batch_index) for source in tables),
        )
        start_query(runner).awaitTermination()
    return runner.store.current()
