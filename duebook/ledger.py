"""The ledger as partner, invoice and payment DataFrames, each covering both sides."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from duebook.functions.dates import timestamp_ntz_lit
from duebook.plans.frames import union_by_name
from duebook.schema import INVOICES, PARTNERS, PAYMENTS, SIDES, Entity, Table


def from_stored(df: DataFrame, table: Table) -> DataFrame:
    """Convert rows from a table's storage schema to the side-neutral schema."""
    renamed_columns = [
        f"{name} AS {field.name}" for name, field in table.fields.items()
    ]
    missing_columns = [
        f"CAST(NULL AS {field.type}) AS {field.name}"
        for field in table.entity.fields
        if table.side not in field.sides
    ]
    return df.selectExpr(f"'{table.side}' AS side", *renamed_columns, *missing_columns)


def to_stored(df: DataFrame, table: Table) -> DataFrame:
    """Filter side-neutral rows to the table's side and convert them to its storage schema."""
    return df.where(f"side = '{table.side}'").selectExpr(
        *(
            f"CAST({field.name} AS {field.type}) AS {name}"
            for name, field in table.fields.items()
        )
    )


class Ledger:
    """Partners, invoices and payments, each with a ``side`` column.

    ``load_entity`` returns an entity's DataFrame and is called lazily on first access, so a job
    opens only the tables it uses. A ledger is immutable, and nothing here triggers a Spark job.
    """

    def __init__(self, load_entity: Callable[[Entity], DataFrame]) -> None:
        self.rows = cache(load_entity)

    @classmethod
    def from_tables(
        cls, read_table: Callable[[Table], DataFrame], sides: Sequence[str] = SIDES
    ) -> Ledger:
        """Build a ledger from a function that reads one stored table."""

        def load_entity(entity: Entity) -> DataFrame:
            tables = [Table(side, entity) for side in sides]
            return union_by_name(
                from_stored(read_table(table), table) for table in tables
            )

        return cls(load_entity)

    @property
    def partners(self) -> DataFrame:
        return self.rows(PARTNERS)

    @property
    def invoices(self) -> DataFrame:
        return self.rows(INVOICES)

    @property
    def payments(self) -> DataFrame:
        return self.rows(PAYMENTS)

    @property
    def spark(self) -> SparkSession:
        return self.invoices.sparkSession

    def table(self, table: Table) -> DataFrame:
        """Return one of the six ledger tables in its storage schema."""
        return to_stored(self.rows(table.entity), table)

    def with_rows(self, entity: Entity, df: DataFrame) -> Ledger:
        """Return a copy of the ledger with one entity's rows replaced by ``df``."""
        return Ledger(
            lambda requested: df if requested is entity else self.rows(requested)
        )

    def where(self, condition: Column | str) -> Ledger:
        """Apply the same filter to partners, invoices and payments."""
        return Ledger(lambda entity: self.rows(entity).where(condition))

    def only(self, side: str) -> Ledger:
        """Filter to one side. The optimizer prunes the other side's scans."""
        return self.where(col("side") == side)

    @cached_property
    def live(self) -> Ledger:
        """The ledger without soft-deleted rows. Soft deletes do not cascade to child rows."""
        return self.where("NOT is_deleted")

    def written_at(self, now: datetime) -> Ledger:
        """Filter to the rows inserted or updated by the run at ``now``."""
        return self.where(col("updated_at") == timestamp_ntz_lit(now))

    def as_of(self, day: date) -> Ledger:
        """Filter to invoices and payments dated on or before ``day``, keeping current flags."""
        issued = self.invoices.where(col("invoice_date") <= day)
        return self.paid_by(day).with_rows(INVOICES, issued)

    def paid_by(self, day: date) -> Ledger:
        """Filter to payments dated on or before ``day``, keeping all invoices."""
        return self.with_rows(PAYMENTS, self.payments.where(col("payment_date") <= day))
