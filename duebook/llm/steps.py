"""Shuffle management and checkpointing for multi-step corpus jobs."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from duebook.plans.scratch import scratch_scope
from duebook.sources.paths import SharedPath

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files as soon as the query finishes.

    Otherwise they remain until garbage collection, and a job needs disk space for all its steps at
    once. A materialized step never needs them again. Queries started concurrently by other threads
    are also cleaned up early, which does not affect their results.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit count so AQE won't coalesce compute-heavy work."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def load_or_compute_step(
    spark: SparkSession,
    folder: str,
    name: str,
    compute: Callable[[], DataFrame],
    write: Callable[[DataFrame, str], object] = lambda df, path: df.write.parquet(path),
) -> DataFrame:
    """Load the Parquet checkpoint of step ``name`` from ``folder``, computing it if missing.

    Each attempt writes to its own folder, and the ``<name>.json`` manifest records the one that
    completed, so an interrupted attempt is never read or overwritten. The step's intermediate
    tables and shuffle files are cleaned up when it finishes.
    """
    manifest_path = SharedPath(spark, f"{folder}/{name}.json")
    if not manifest_path.exists():
        attempt_folder = f"{name}-{uuid.uuid4().hex}"
        with scratch_scope(), releasing_shuffles(spark):
            df = compute()
            write(df, f"{folder}/{attempt_folder}")
        manifest_path.create_text(
            json.dumps({"folder": attempt_folder, "schema": df.schema.jsonValue()})
        )
    manifest = json.loads(manifest_path.read_text())
    schema = StructType.fromJson(manifest["schema"])
    return spark.read.schema(schema).parquet(f"{folder}/{manifest['folder']}")
