"""DataFrame utility functions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, md5, struct, to_json, unhex
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer prune joins and unions with it."""
    return spark.createDataFrame([], schema).limit(0)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_schema_ddl(df: DataFrame) -> str:
    """Return the DataFrame's schema as a DDL string."""
    return ", ".join(f"`{name}` {type_name}" for name, type_name in df.dtypes)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select, reorder and cast columns to match a DDL ``schema``."""
    return df.to(StructType.fromDDL(schema))


def zero_fill(df: DataFrame, **dimensions: Column) -> DataFrame:
    """Return one row for every combination of ``dimensions``, filling missing values with 0.

    Each dimension is a constant array, such as the ledger sides or the days of a period, so the
    grid does not grow with the data. Rows outside the grid are dropped.
    """
    grid = df.sparkSession.range(0, 1, 1, numPartitions=1)
    for name, values in dimensions.items():
        grid = grid.withColumn(name, explode(values))
    return grid.drop("id").join(df, list(dimensions), "left").fillna(0)


def content_hash(columns: Iterable[str]) -> Column:
    """Return a 128-bit hash of a feed row, used by later runs to detect already processed rows."""
    return unhex(md5(to_json(struct(*sorted(columns))))).alias("content_hash")


def filter_unprocessed(df: DataFrame, processed: DataFrame) -> DataFrame:
    """Return rows whose :func:`content_hash` is not in ``processed``, which may be far larger."""
    hashed = df.select("*", content_hash(df.columns))
    duplicates = processed.join(
        hashed.select("content_hash"), "content_hash", "left_semi"
    )
    return hashed.join(duplicates, "content_hash", "left_anti").drop("content_hash")
