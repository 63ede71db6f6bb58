"""Row-by-row builders for small test ledgers and feeds. All names and amounts are synthetic."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from duebook.schema import (
    AP,
    AR,
    ENTITIES,
    INVOICES,
    MONEY,
    NETTING_REQUESTS,
    PARTNERS,
    PAYMENTS,
    SUBMISSIONS,
    TABLES,
    UPDATES,
    Table,
    name_for_side,
    load_feed,
)

TODAY = date(2026, 7, 27)
NOW = datetime(2026, 7, 27, 18)
LONG_AGO = datetime(2026, 1, 1, 8)

SOURCES = (*TABLES, SUBMISSIONS, NETTING_REQUESTS, UPDATES, *map(load_feed, ENTITIES))
_CODE_PREFIX = {AR: "CUST", AP: "SUPP"}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    MONEY: pa.decimal128(18, 2),
    "array<string>": pa.list_(pa.string()),
}
_STRING_PARSERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    MONEY: Decimal,
}


def days_ago(days: int) -> date:
    return TODAY - timedelta(days=days)


def write_rows(source, rows, path) -> None:
    """Write dicts to Parquet with the source's schema. Dates and amounts may be strings."""

    def parse_value(value, type_name):
        return (
            _STRING_PARSERS.get(type_name, str)(value)
            if isinstance(value, str)
            else value
        )

    columns = {
        name: pa.array(
            [parse_value(row.get(name), type_name) for row in rows],
            _ARROW_TYPES[type_name],
        )
        for name, type_name in re.findall(r"(\w+) (\S+?)(?:, |$)", source.schema)
    }
    pq.write_table(pa.table(columns), path)


class LedgerBuilder:
    """Builds the six ledger tables and all feeds, with valid defaults for unspecified fields."""

    def __init__(self):
        self.rows = {source: [] for source in SOURCES}

    def _add(self, side, entity, values):
        row = {
            "is_deleted": False,
            "created_at": LONG_AGO,
            "updated_at": LONG_AGO,
            **values,
        }
        self.rows[Table(side, entity)].append(
            {name_for_side(k, side): v for k, v in row.items()}
        )
        return self

    def _feed(self, feed, id_column, values):
        self.rows[feed].append({id_column: len(self.rows[feed]) + 1, **values})
        return self

    def partner(self, side, partner_id, **values):
        defaults = {
            "partner_id": partner_id,
            "partner_code": f"{_CODE_PREFIX[side]}-{partner_id:03d}",
            "company_name": f"Firm {partner_id}",
            "credit_limit": 0,
        }
        return self._add(side, PARTNERS, defaults | values)

    def invoice(
        self,
        side,
        invoice_id,
        partner_id,
        total,
        issued_on="2026-06-01",
        due=TODAY,
        **values,
    ):
        defaults = {
            "invoice_id": invoice_id,
            "invoice_number": f"{side}-{invoice_id}",
            "partner_id": partner_id,
            "invoice_date": issued_on,
            "due_date": due,
            "amount": total,
            "tax_amount": 0,
            "total_amount": total,
            "status": "Unpaid",
        }
        return self._add(side, INVOICES, defaults | values)

    def payment(self, side, invoice_id, amount, paid_on="2026-07-01", **values):
        payment_id = len(self.rows[Table(side, PAYMENTS)]) + 1
        defaults = {
            "payment_id": payment_id,
            "payment_number": f"PAY-{side}-{payment_id}",
            "invoice_id": invoice_id,
            "payment_date": paid_on,
            "amount_paid": amount,
            "payment_method": "Bank Transfer",
        }
        return self._add(side, PAYMENTS, defaults | values)

    def submission(self, **values):
        defaults = {
            "invoice_type": AR,
            "invoice_number": f"NEW-{len(self.rows[SUBMISSIONS]) + 1}",
            "partner_code": "CUST-001",
            "invoice_date": "2026-07-27",
            "due_date": "2026-08-27",
            "amount": "100",
            "tax_rate": "0.10",
        }
        return self._feed(SUBMISSIONS, "submission_id", defaults | values)

    def request(self, customer_code, supplier_code, **values):
        codes = {"customer_code": customer_code, "supplier_code": supplier_code}
        return self._feed(NETTING_REQUESTS, "request_id", codes | values)

    def update(self, table_name, row_key, changed_at="2026-07-20 10:00", **values):
        target = {
            "table_name": table_name,
            "row_key": row_key,
            "changed_at": changed_at,
        }
        return self._feed(UPDATES, "update_id", target | values)

    def line(self, entity, side=AR, **values):
        defaults = {
            "company_name": "Firm",
            "credit_limit": 0,
            "invoice_date": TODAY,
            "due_date": TODAY,
            "amount": 100,
            "tax_amount": 0,
            "total_amount": 100,
            "status": "Unpaid",
            "payment_date": TODAY,
            "amount_paid": 100,
            "payment_method": "Cash",
            "is_deleted": False,
        }
        return self._feed(
            load_feed(entity), "line_id", {"side": side, **defaults, **values}
        )

    def write(self, folder) -> str:
        for source, rows in self.rows.items():
            write_rows(source, rows, f"{folder}/{source.name}.parquet")
        return str(folder)


def build_sample_ledger() -> LedgerBuilder:
    """Build a ledger with five partners per side and invoices in every aging bucket.

    Partner 5 is both a customer and a supplier.
    """
    builder = LedgerBuilder()
    for side in (AR, AP):
        for partner_id in range(1, 6):
            tax_code = "0109999999" if partner_id == 5 else f"{side}{partner_id}"
            builder.partner(
                side, partner_id, tax_code=tax_code, email=f"{partner_id}@firm.example"
            )
    builder.invoice(AR, 1, 1, 49_500_000, "2026-03-01", "2026-03-31")
    builder.invoice(
        AR, 2, 2, 77_000_000, "2026-05-01", "2026-05-31", status="Partially Paid"
    )
    builder.invoice(AR, 3, 3, 27_500_000, "2026-06-10", "2026-07-10")
    builder.invoice(AR, 4, 4, 33_000_000, "2026-06-01", "2026-07-01", status="Paid")
    builder.invoice(AR, 5, 1, 55_000_000, "2026-07-10", "2026-08-10")
    builder.invoice(AR, 6, 5, 132_000_000, "2026-06-15", "2026-07-15")
    builder.invoice(AP, 1, 1, 88_000_000, "2026-04-10", "2026-05-10")
    builder.invoice(
        AP, 2, 2, 16_500_000, "2026-06-15", "2026-07-15", status="Partially Paid"
    )
    builder.invoice(AP, 3, 3, 40_000_000, "2026-05-20", "2026-06-20", status="Paid")
    builder.invoice(AP, 4, 4, 8_800, "2026-07-15", "2026-08-15")
    builder.invoice(AP, 5, 5, 77_000_000, "2026-06-20", "2026-07-20")
    builder.payment(AR, 2, 40_000_000, "2026-06-05").payment(
        AR, 4, 33_000_000, "2026-06-28"
    )
    builder.payment(AP, 2, 10_000_000, "2026-07-10").payment(
        AP, 3, 40_000_000, "2026-06-18"
    )
    return builder
