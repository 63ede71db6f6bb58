"""Schemas and constraints for the ledger tables and their input feeds.

There are two sides, receivables (``AR``) and payables (``AP``), each modeled as
partner 1:N invoice 1:N payment, giving six tables on disk. In memory both sides of an entity share
one DataFrame with a ``side`` column, where ``partner_id`` and ``partner_code`` refer to either the
customer or the supplier, so one implementation of each job handles both sides.
"""

from __future__ import annotations

from dataclasses import dataclass

AR = "AR"
AP = "AP"
SIDES = (AR, AP)
ROLES = {AR: "customer", AP: "supplier"}

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

# Allowed values for invoice status and payment method.
UNPAID = "Unpaid"
PARTIALLY_PAID = "Partially Paid"
PAID = "Paid"
STATUSES = (UNPAID, PARTIALLY_PAID, PAID)
BANK_TRANSFER = "Bank Transfer"
NETTING = "Netting"
PAYMENT_METHODS = (BANK_TRANSFER, "Cash", "Credit Card", NETTING)

# Ids are unique only within a side, so these are composite keys. The id comes first because
# Spark sorts fastest when the leading column has high cardinality.
ACCOUNT_KEY = ["partner_id", "side"]
INVOICE = ["invoice_id", "side"]


@dataclass(frozen=True)
class Field:
    """A ledger column and its constraints."""

    name: str
    type: str = "string"
    required: bool = True
    width: int | None = None
    range: str | None = None
    allowed: tuple[str, ...] = ()
    not_before: str | None = None
    default: object = None
    sides: tuple[str, ...] = SIDES


AUDIT_TIMESTAMP_FIELDS = (
    Field("created_at", "timestamp_ntz"),
    Field("updated_at", "timestamp_ntz"),
)
_IS_DELETED = Field("is_deleted", "boolean", default=False)


@dataclass(frozen=True)
class Entity:
    """Partners, invoices or payments. Both ``id`` and the business ``key`` are unique per side."""

    name: str
    id: str
    key: str
    fields: tuple[Field, ...]
    parent: Entity | None = None

    @property
    def columns(self) -> list[str]:
        """The stored column names, including audit timestamps."""
        return [field.name for field in self.fields + AUDIT_TIMESTAMP_FIELDS]


PARTNERS = Entity(
    "partners",
    id="partner_id",
    key="partner_code",
    fields=(
        Field("partner_id", "bigint"),
        Field("partner_code", width=50),
        Field("company_name", width=150),
        Field("contact_name", required=False, width=100),
        Field("email", required=False, width=100),
        Field("phone", required=False, width=20),
        Field("address", required=False, width=250),
        Field("tax_code", required=False, width=20),
        Field("credit_limit", MONEY, range=">= 0", default=0, sides=(AR,)),
        _IS_DELETED,
    ),
)
INVOICES = Entity(
    "invoices",
    id="invoice_id",
    key="invoice_number",
    parent=PARTNERS,
    fields=(
        Field("invoice_id", "bigint"),
        Field("invoice_number", width=50),
        Field("partner_id", "bigint"),
        Field("invoice_date", "date"),
        Field("due_date", "date", not_before="invoice_date"),
        Field("amount", MONEY, range="> 0"),
        Field("tax_amount", MONEY, range=">= 0", default=0),
        Field("total_amount", MONEY, range="> 0"),
        Field("description", required=False, width=250),
        Field("status", width=20, allowed=STATUSES, default=UNPAID),
        _IS_DELETED,
    ),
)
PAYMENTS = Entity(
    "payments",
    id="payment_id",
    key="payment_number",
    parent=INVOICES,
    fields=(
        Field("payment_id", "bigint"),
        Field("payment_number", width=50),
        Field("invoice_id", "bigint"),
        Field("payment_date", "date"),
        Field("amount_paid", MONEY, range="> 0"),
        Field(
            "payment_method", width=50, allowed=PAYMENT_METHODS, default=BANK_TRANSFER
        ),
        Field("reference_number", required=False, width=100),
        _IS_DELETED,
    ),
)
ENTITIES = (PARTNERS, INVOICES, PAYMENTS)


def name_for_side(name: str, side: str) -> str:
    """Return the side-specific form of a name, e.g. ``customer_id`` for ``partner_id`` in AR."""
    return name.replace("partner", ROLES[side])


@dataclass(frozen=True)
class Table:
    """One of the six stored tables: one side of an entity."""

    side: str
    entity: Entity

    @property
    def name(self) -> str:
        return f"{self.side.lower()}_{name_for_side(self.entity.name, self.side)}"

    @property
    def id(self) -> str:
        return name_for_side(self.entity.id, self.side)

    @property
    def fields(self) -> dict[str, Field]:
        """The table's fields keyed by stored column name, in schema order."""
        side_fields = (
            field
            for field in self.entity.fields + AUDIT_TIMESTAMP_FIELDS
            if self.side in field.sides
        )
        return {name_for_side(field.name, self.side): field for field in side_fields}

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {field.type}" for name, field in self.fields.items())


TABLES = tuple(Table(side, entity) for entity in ENTITIES for side in SIDES)


@dataclass(frozen=True)
class Feed:
    """An external source of unvalidated input rows."""

    name: str
    schema: str


FORM_FIELDS = (
    "invoice_type",
    "invoice_number",
    "partner_code",
    "invoice_date",
    "due_date",
    "amount",
    "tax_rate",
    "description",
)
SUBMISSIONS = Feed(
    "invoice_submissions",
    "submission_id bigint, "
    + "".join(f"{name} string, " for name in FORM_FIELDS)
    + "submitted_at timestamp_ntz",
)
NETTING_REQUESTS = Feed(
    "netting_requests",
    "request_id bigint, customer_code string, supplier_code string, netting_date date, "
    "requested_at timestamp_ntz",
)
UPDATES = Feed(
    "ledger_updates",
    "update_id bigint, table_name string, row_key string, changed_at timestamp_ntz, "
    f"new_company_name string, new_email string, new_credit_limit {MONEY}, new_due_date date, "
    f"new_status string, new_amount_paid {MONEY}, new_is_deleted boolean",
)


def load_feed(entity: Entity) -> Feed:
    """Return the feed definition for a full load of ``entity``, covering both sides."""
    columns = "".join(f"{field.name} {field.type}, " for field in entity.fields)
    return Feed(
        f"load_{entity.name}",
        f"line_id bigint, side string, {columns}omitted_columns array<string>",
    )
