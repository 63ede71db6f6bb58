"""Row- and column-level diff between two published versions of the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from duebook.plans.frames import empty_dataframe, union_by_name
from duebook.schema import TABLES, Table
from duebook.sources.store import Version


def diff_versions(old: Version, new: Version) -> DataFrame:
    """Return one row per ``ADDED`` or ``REMOVED`` ledger row and one per ``CHANGED`` column value.

    Rows are joined on id and compared exactly, and values are rendered as strings. Partitions
    shared by both versions are skipped, so the cost scales with the modified partitions.
    """
    return union_by_name(
        _diff_table(
            table,
            _read_unshared_partitions(table, old, new),
            _read_unshared_partitions(table, new, old),
        )
        for table in TABLES
    )


def _read_unshared_partitions(
    table: Table, version: Version, other: Version
) -> DataFrame:
    if table.name not in version.tables:
        return empty_dataframe(version.spark, table.schema)
    return (
        version.tables[table.name]
        .apart_from(other.tables.get(table.name))
        .read(version.spark)
    )


def _to_string_sql(expr: str, type_name: str) -> str:
    if type_name != "timestamp_ntz":
        return f"string({expr})"
    # Avoid date_format: it converts via the session time zone, where the timestamp may not exist.
    fraction = f"rpad(substr(string({expr}), 21), 6, '0')"
    return f"concat(left(string({expr}), 19), '.', {fraction})"


def _diff_table(table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        # The flag distinguishes an all-null row from a missing row after the outer join.
        return df.withColumn("is_stored", lit(True)).alias(alias)

    def diff_struct_sql(
        column: str, change_type: str, before: str = "NULL", after: str = "NULL"
    ) -> str:
        return f"""named_struct('column_name', '{column}', 'change_type', '{change_type}',
                                'old_value', string({before}), 'new_value', string({after}))"""

    def column_diff_sql(name: str, type_name: str) -> str:
        values = (
            _to_string_sql(f"{version}.{name}", type_name) for version in ("old", "new")
        )
        return f"IF(old.{name} <=> new.{name}, NULL, {diff_struct_sql(name, 'CHANGED', *values)})"

    column_diffs = ", ".join(
        column_diff_sql(name, field.type) for name, field in table.fields.items()
    )
    row_diffs = f"""CASE WHEN old.is_stored IS NULL THEN array({diff_struct_sql("*", "ADDED")})
                        WHEN new.is_stored IS NULL THEN array({diff_struct_sql("*", "REMOVED")})
                        ELSE array({column_diffs}) END"""
    is_unchanged = " AND ".join(
        f"old.{name} <=> new.{name}" for name in ("is_stored", *table.fields)
    )
    return (
        prepare_join_side(old_df, "old")
        .join(
            prepare_join_side(new_df, "new"),
            F.expr(f"old.{table.id} = new.{table.id}"),
            "full",
        )
        .where(f"NOT ({is_unchanged})")
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"coalesce(old.{table.id}, new.{table.id}) AS row_id",
            f"inline({row_diffs})",
        )
        .where("change_type IS NOT NULL")
    )
