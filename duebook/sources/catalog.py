"""A bucketed copy of the ledger in the Spark catalog, optimized for repeated aging reports.

Invoices and payments are co-bucketed by ``invoice_id``, so one side's payments are aggregated and
joined to their invoices without a shuffle. This pays off when many reports run after a close.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from duebook.ledger import Ledger
from duebook.plans.concurrency import run_concurrently
from duebook.schema import PARTNERS, SIDES, TABLES, Table


def save_bucketed(ledger: Ledger, database: str, num_buckets: int) -> None:
    """Save the six bucketed tables to ``database``, which must exist and not yet contain them."""

    def save_table(table: Table) -> None:
        bucket_key = table.id if table.entity is PARTNERS else "invoice_id"
        # Repartition so each task holds one bucket and writes one file instead of one per bucket.
        writer = (
            ledger.table(table)
            .repartition(num_buckets, bucket_key)
            .write.format("parquet")
        )
        writer.bucketBy(num_buckets, bucket_key).sortBy(bucket_key).saveAsTable(
            f"{database}.{table.name}"
        )

    run_concurrently(ledger.spark, *(partial(save_table, table) for table in TABLES))


def read_catalog(
    spark: SparkSession, database: str, sides: Sequence[str] = SIDES
) -> Ledger:
    """Read the ledger from a catalog database. Joins use bucketing if only one side is read."""
    return Ledger.from_tables(
        lambda table: spark.table(f"{database}.{table.name}"), sides
    )
