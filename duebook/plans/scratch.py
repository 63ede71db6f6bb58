"""Intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from duebook.sources.paths import SharedPath

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scratch_paths: ContextVar[list[SharedPath] | None] = ContextVar(
    "written", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="duebook-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, so it is computed only once.

    Unlike a cache, the table survives executor loss. Downstream steps benefit from column pruning,
    and Spark uses the table's actual size to decide whether to broadcast it.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark, "step")
    tracked_paths = _scratch_paths.get()
    if tracked_paths is not None:
        tracked_paths.append(SharedPath(spark, path))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Return the result of :func:`materialize` and its row count, read from the Parquet footers."""
    materialized = materialize(df)
    return materialized, materialized.count()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete only the tables that :func:`materialize` wrote inside the block.

    Write or collect results inside the block: DataFrames built in it cannot be used afterwards.
    """
    tracked_paths: list[SharedPath] = []
    token = _scratch_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for path in tracked_paths:
            path.remove()
