"""Validation, ID remapping and bulk loading of an external ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from duebook.jobs.loading import (
    APPEND_OUTCOMES,
    LOAD_OUTCOMES,
    append_books,
    load_ledger,
)
from duebook.operators import quality
from duebook.operators.identifiers import renumber_books
from duebook.plans.frames import union_by_name
from duebook.queries.setting import RUN_TIME, new_ledger_store, new_store
from duebook.schema import ENTITIES, load_feed
from duebook.sources.files import read_ledger, read_load_lines

_LINE_KEY = ["source_table", "line_id"]


def bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the input lines into a new ledger and return the outcome of each line."""
    version = new_store(spark).apply(
        load_ledger, read_load_lines(spark, folder), RUN_TIME
    )
    return version.read(LOAD_OUTCOMES)


def append_to_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Append the input lines to the ledger with new IDs and return the outcome of each line."""
    lines = read_load_lines(spark, folder)
    return (
        new_ledger_store(spark, folder)
        .apply(append_books, lines, RUN_TIME)
        .read(APPEND_OUTCOMES)
    )


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Find required values still missing from the input lines after defaults are applied."""
    lines = quality.with_defaults(read_load_lines(spark, folder))
    return quality.find_rule_violations(lines, quality.REQUIRED).select(
        *_LINE_KEY, "column_name", "side"
    )


def check_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Find input strings that exceed their ledger column's maximum length."""
    return quality.find_rule_violations(
        read_load_lines(spark, folder), quality.WIDTH
    ).select(
        *_LINE_KEY,
        "column_name",
        "max_length",
        length("found_value").cast("long").alias("actual_length"),
    )


def check_values(spark: SparkSession, folder: str) -> DataFrame:
    """Find out-of-range amounts, disallowed values and due dates before invoice dates."""
    rules = (quality.RANGE, quality.ALLOWED_VALUE, quality.DATE_ORDER)
    return quality.find_rule_violations(read_load_lines(spark, folder), *rules).select(
        *_LINE_KEY, "column_name", "rule_name", "found_value"
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Find input lines with a duplicate ID or business key."""
    return quality.find_unique_violations(read_load_lines(spark, folder)).select(
        *_LINE_KEY, "column_name", "line_count", "first_line_id"
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find input invoices with no matching partner and payments with no matching invoice."""
    return quality.find_foreign_key_violations(read_load_lines(spark, folder))


def apply_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Apply defaults to every input line and return the columns that have a default."""
    lines = quality.with_defaults(read_load_lines(spark, folder))
    filled = union_by_name(
        lines.rows(entity).withColumn("source_table", lit(load_feed(entity).name))
        for entity in ENTITIES
    ).select(
        *_LINE_KEY,
        "credit_limit",
        "tax_amount",
        "status",
        "payment_method",
        "is_deleted",
    )
    return quality.with_audit_timestamps(filled, RUN_TIME)


def assign_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign input lines new IDs that continue from the ledger's, and remap their foreign keys."""
    return renumber_books(read_load_lines(spark, folder), read_ledger(spark, folder))
