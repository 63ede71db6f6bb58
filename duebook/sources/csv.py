"""Lossless UTF-8 CSV import and export for the ledger and its feeds.

Nulls are written as empty fields and empty strings as ``""``. Quotes inside a field are doubled,
and a quoted field may span lines.
"""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, raise_error, when
from pyspark.sql.types import StructField, StructType

from duebook.ledger import Ledger
from duebook.plans.concurrency import run_concurrently
from duebook.schema import MONEY, TABLES, Feed, Table

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so file size determines the size of each read task.
_ROWS_PER_FILE = 500_000

# Required format for each type. A cast alone would round 1.005 and accept 2026 as a date.
_DATE_PATTERN = r"[+-]?[0-9]{4,}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    MONEY: r"-?[0-9]+(\.[0-9]{1,2})?",
    "boolean": r"(?i:true|false)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` as CSV to ``folder``, which must not already exist."""
    rows.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=_ROWS_PER_FILE,
    ).csv(folder)


def read_csv(spark: SparkSession, path: str, source: Table | Feed) -> DataFrame:
    """Read CSV files, enforcing the schema of ``source``.

    The scan fails on a header mismatch, a record with the wrong number of fields, a value that is
    invalid for its type, or a null in a required ledger column.
    """
    fields = StructType.fromDDL(source.schema).fields
    ledger_fields = source.fields if isinstance(source, Table) else {}
    required_cols = {name for name, field in ledger_fields.items() if field.required}
    raw_df = (
        spark.read.schema(", ".join(f"{field.name} string" for field in fields))
        .options(
            **_CSV_OPTIONS,
            multiLine=True,
            enforceSchema=False,
            mode="FAILFAST",
            # The default nullValue also reads "" as null, so use a sentinel that matches no data.
            nullValue=uuid.uuid4().hex,
            # This defaults to the NUL character, which would then be dropped from quoted strings.
            charToEscapeQuoteEscaping='"',
        )
        .csv(path)
    )
    return raw_df.select(
        *(
            _parse_field(field, source.name, field.name in required_cols)
            for field in fields
        )
    )


def _parse_field(field: StructField, source_name: str, required: bool) -> Column:
    raw = col(field.name)
    type_name = field.dataType.simpleString()
    parsed = raw
    if type_name in _TYPE_PATTERNS:
        parsed = when(
            raw.rlike(rf"\A{_TYPE_PATTERNS[type_name]}\z"), raw.try_cast(type_name)
        )
    parse_error = raise_error(
        format_string(
            f"{source_name}.{field.name} needs a {type_name} but holds %s", raw
        )
    )
    return coalesce(parsed, when(raw.isNotNull() | required, parse_error)).alias(
        field.name
    )


def export_ledger(ledger: Ledger, folder: str) -> None:
    """Write one CSV directory per table, including soft-deleted rows."""
    writes = (
        partial(write_csv, ledger.table(table), f"{folder}/{table.name}")
        for table in TABLES
    )
    run_concurrently(ledger.spark, *writes)


def read_export(spark: SparkSession, folder: str) -> Ledger:
    """Read a ledger from CSV directories written by :func:`export_ledger` or another system."""
    return Ledger.from_tables(
        lambda table: read_csv(spark, f"{folder}/{table.name}", table)
    )
