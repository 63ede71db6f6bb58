"""Read the ledger and its feeds from files, always with explicit schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from duebook.ledger import Ledger
from duebook.schema import SIDES, Feed, Table, load_feed
from duebook.sources.csv import read_csv

FEED_FORMATS = ("parquet", "csv", "json")


def table_path(folder: str, source: Table | Feed) -> str:
    """Return the path of the Parquet file or directory for ``source`` under ``folder``."""
    return f"{folder}/{source.name}.parquet"


def read_table(spark: SparkSession, folder: str, source: Table | Feed) -> DataFrame:
    return spark.read.schema(source.schema).parquet(table_path(folder, source))


def read_feed(
    spark: SparkSession, path: str, feed: Feed, file_format: str
) -> DataFrame:
    """Read a feed's files in one of ``FEED_FORMATS``. A malformed record fails the scan."""
    if file_format == "csv":
        return read_csv(spark, path, feed)
    return spark.read.load(path, file_format, feed.schema, mode="FAILFAST")


def read_ledger(
    spark: SparkSession, folder: str, sides: Sequence[str] = SIDES
) -> Ledger:
    """Read the ledger tables for ``sides`` from a directory of Parquet tables."""
    return Ledger.from_tables(lambda table: read_table(spark, folder, table), sides)


def read_load_lines(spark: SparkSession, folder: str) -> Ledger:
    """Read the three unvalidated input tables for a full load."""
    return Ledger(lambda entity: read_table(spark, folder, load_feed(entity)))
