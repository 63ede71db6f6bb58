"""Control totals for reconciling two copies of a ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    length,
    lit,
    sequence,
    when,
)

from duebook.functions.money import zero_if_null, sum_if
from duebook.ledger import Ledger
from duebook.plans.frames import conform_to_schema, union_by_name, zero_fill
from duebook.schema import INVOICES, MONEY, MONEY_TOTAL, PAYMENTS, TABLES, Table

_AMOUNT_COLUMNS = {INVOICES: "total_amount", PAYMENTS: "amount_paid"}
# SQL templates that encode each non-string type as an integer without collisions.
_TO_INTEGER_EXPRS = {
    "bigint": "{}",
    "boolean": "{}",
    MONEY: "{} * 100",
    "date": "unix_date({})",
    "timestamp_ntz": "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {})",
}


def table_totals(ledger: Ledger) -> DataFrame:
    """Return each table's row count and total invoiced or paid, including soft-deleted rows."""
    amounts = union_by_name(
        ledger.table(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{_AMOUNT_COLUMNS.get(table.entity, 'NULL')} AS amount",
        )
        for table in TABLES
    )
    totals = amounts.groupBy("table_name").agg(
        count("*").alias("row_count"), F.sum("amount").alias("amount_sum")
    )
    has_amount = col("table_name").isin(
        [t.name for t in TABLES if t.entity in _AMOUNT_COLUMNS]
    )
    return zero_fill(
        totals, table_name=lit([table.name for table in TABLES])
    ).withColumn("amount_sum", when(has_amount, col("amount_sum")))


def column_totals(ledger: Ledger) -> DataFrame:
    """Return each column's row, null and distinct counts, and its total string length or amount.

    All columns are unpivoted and aggregated together to avoid one distinct count per column.
    """
    columns = [
        (table, name, f.type) for table in TABLES for name, f in table.fields.items()
    ]

    def unpivot_table(table: Table) -> DataFrame:
        structs_sql = ", ".join(
            f"""named_struct(
                'column_no', {column_no},
                'text', string({"NULL" if type_name in _TO_INTEGER_EXPRS else name}),
                'integer', bigint({_TO_INTEGER_EXPRS.get(type_name, "NULL").format(name)}))"""
            for column_no, (source_table, name, type_name) in enumerate(columns)
            if source_table == table
        )
        return ledger.table(table).selectExpr(f"inline(array({structs_sql}))")

    column_no = col("column_no")
    value_count = col("count")
    is_null = isnull("text") & isnull("integer")
    is_text, is_money = (
        column_no.isin(
            [n for n, (_, _, type_name) in enumerate(columns) if type_name == dtype]
        )
        for dtype in ("string", MONEY)
    )
    totals = (
        union_by_name(map(unpivot_table, TABLES))
        .groupBy("column_no", "text", "integer")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum(value_count).alias("row_count"),
            sum_if(is_null, value_count).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            zero_if_null(F.sum(length("text") * value_count)).alias("char_count"),
            sum_if(is_money, expr("`integer` * 0.01") * value_count).alias(
                "amount_sum"
            ),
        )
    )
    labels_sql = ", ".join(
        f"array('{table.name}', '{name}')" for table, name, _ in columns
    )
    label = expr(f"array({labels_sql})")[column_no]
    all_column_numbers = sequence(lit(0), lit(len(columns) - 1))
    return conform_to_schema(
        zero_fill(totals, column_no=all_column_numbers).withColumns(
            {
                "table_name": label[0],
                "column_name": label[1],
                "char_count": when(is_text, col("char_count")),
                "amount_sum": when(is_money, col("amount_sum")),
            }
        ),
        "table_name string, column_name string, row_count bigint, null_count bigint, "
        f"distinct_count bigint, char_count bigint, amount_sum {MONEY_TOTAL}",
    )
