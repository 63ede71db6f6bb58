"""Overdue notices for customers, and a digest of payables for the accounts team."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
    trim,
    when,
)

from duebook.functions.aging import days_past_due
from duebook.functions.html import escape_html, render_template
from duebook.ledger import Ledger
from duebook.operators.balances import restrict_to_invoices, open_items, with_partner
from duebook.plans.frames import conform_to_schema
from duebook.plans.scratch import materialize
from duebook.plans.windows import with_window_measures, row_number
from duebook.schema import AP, AR, MONEY

GRACE_DAYS = 3
DUE_SOON_DAYS = 5

NOTICE_PLACEHOLDERS = (
    "customer_name",
    "invoice_number",
    "invoice_date",
    "due_date",
    "overdue_days",
    "remaining_amount",
    "pay_by_date",
)
NOTICE_TEMPLATE = (
    "<p>{customer_name}</p>"
    "<p>Invoice {invoice_number} of {invoice_date}, due {due_date}, "
    "is {overdue_days} days late.</p>"
    "<p>Please pay {remaining_amount} VND by {pay_by_date}.</p>"
)
MESSAGE_TEMPLATE = (
    '<!DOCTYPE html><html><head><meta charset="utf-8"><title>Payment reminder</title>'
    "<style>body { font-family: sans-serif; max-width: 40em } table { width: 100% } "
    "th { text-align: left } footer { color: gray }</style></head><body>"
    "<h1>Payment reminder</h1>"
    "<p>Dear {customer_name},</p>"
    "<p>Our books show that this invoice is still open.</p>"
    "<table>"
    "<tr><th>Invoice number</th><td>{invoice_number}</td></tr>"
    "<tr><th>Invoice date</th><td>{invoice_date}</td></tr>"
    "<tr><th>Due date</th><td>{due_date}</td></tr>"
    "<tr><th>Days overdue</th><td>{overdue_days}</td></tr>"
    "<tr><th>Remaining amount</th><td>{remaining_amount} VND</td></tr>"
    "</table>"
    "<p>Please pay by {pay_by_date}.</p>"
    "<p>If you have paid already, please send us proof of the payment.</p>"
    "<p>You can reach us at {contact}.</p>"
    "<footer>This message was sent automatically. Please do not reply to it.</footer>"
    "</body></html>"
)
READY = "READY"
NO_ADDRESS = "NO_ADDRESS"
# Printable ASCII on either side of a single @.
_EMAIL_PATTERN = r"\A[!-?A-~]+@[!-?A-~]+\z"

DIGEST_PAGE_SIZE = 10
DIGEST_ROW_TEMPLATE = (
    "<tr><td>{invoice_number}</td><td>{company_name}</td>"
    "<td>{due_date}</td><td>{remaining}</td></tr>"
)
DIGEST_PAGE_TEMPLATE = (
    '<!DOCTYPE html><html><head><meta charset="utf-8">'
    "<title>Supplier invoices due soon</title></head><body>"
    "<h1>Supplier invoices due soon, page {page_no}</h1>"
    "<table><thead><tr><th>Invoice</th><th>Supplier</th><th>Due</th><th>Remaining</th></tr></thead>"
    "<tbody>{rows_html}</tbody></table>"
    "<p>Invoices on this page: {invoice_count}. To be paid: {remaining_total} VND.</p>"
    "</body></html>"
)


@dataclass(frozen=True)
class ReminderTemplate:
    """A reminder ``template`` that can use ``NOTICE_PLACEHOLDERS`` and the sender ``{contact}``."""

    template: str = MESSAGE_TEMPLATE
    contact: str = "the address on the invoice"

    def html(self) -> Column:
        """Render the template with a notice's HTML-escaped values."""
        values = {name: escape_html(col(name)) for name in NOTICE_PLACEHOLDERS}
        return render_template(
            self.template, {**values, "contact": escape_html(lit(self.contact))}
        )


def build_overdue_notices(
    ledger: Ledger, as_of: date, grace_days: int = GRACE_DAYS
) -> DataFrame:
    """Build one notice per open receivable due before ``as_of``, even without an email address."""
    receivables = ledger.only(AR)
    overdue = open_items(receivables).where(col("due_date") < as_of)
    notices = with_partner(overdue, receivables, "company_name", "email").withColumns(
        {
            "customer_name": col("company_name"),
            "overdue_days": days_past_due(as_of),
            "pay_by_date": lit(as_of + timedelta(days=grace_days)),
        }
    )
    return conform_to_schema(
        notices,
        "invoice_id bigint, customer_name string, email string, invoice_number string, "
        f"invoice_date date, due_date date, overdue_days bigint, remaining_amount {MONEY}, "
        "pay_by_date date",
    )


def render_notices(notices: DataFrame, template: str = NOTICE_TEMPLATE) -> DataFrame:
    """Add ``body_html`` by filling the template's ``NOTICE_PLACEHOLDERS`` with escaped values."""
    return notices.withColumn("body_html", ReminderTemplate(template).html())


def build_reminder_messages(
    notices: DataFrame, template: ReminderTemplate
) -> DataFrame:
    """Build one message per notice: ``READY`` with a valid ``recipient``, else ``NO_ADDRESS``."""
    has_valid_email = trim("email").rlike(_EMAIL_PATTERN)
    return notices.select(
        "invoice_id",
        when(has_valid_email, trim("email")).alias("recipient"),
        when(has_valid_email, READY).otherwise(NO_ADDRESS).alias("delivery"),
        template.html().alias("message_html"),
    )


def get_payables_due_soon(
    ledger: Ledger, as_of: date, horizon_days: int = DUE_SOON_DAYS
) -> DataFrame:
    """Return open payables due between ``as_of`` and ``horizon_days`` later, inclusive."""
    payables = ledger.only(AP)
    is_due_soon = col("due_date").between(as_of, as_of + timedelta(days=horizon_days))
    due_payables = open_items(
        restrict_to_invoices(payables, payables.invoices.where(is_due_soon))
    )
    enriched = (
        with_partner(due_payables, payables, "partner_code", "company_name")
        .withColumnsRenamed(
            {"partner_code": "supplier_code", "company_name": "supplier_name"}
        )
        .withColumn("days_until_due", -days_past_due(as_of))
    )
    return conform_to_schema(
        enriched,
        "invoice_id bigint, invoice_number string, supplier_code string, supplier_name string, "
        f"due_date date, days_until_due bigint, remaining_amount {MONEY}",
    )


def render_digest_pages(
    due_payables: DataFrame,
    page_size: int = DIGEST_PAGE_SIZE,
    row_template: str = DIGEST_ROW_TEMPLATE,
    page_template: str = DIGEST_PAGE_TEMPLATE,
) -> DataFrame:
    """Paginate :func:`get_payables_due_soon` by due date and render ``message_html`` per page."""
    if page_size < 1:
        raise ValueError(f"page_size must be at least 1, not {page_size}")
    placeholder_columns = {
        "invoice_number": "invoice_number",
        "company_name": "supplier_name",
        "due_date": "due_date",
        "remaining": "remaining_amount",
    }
    row_html = render_template(
        row_template,
        {
            name: escape_html(col(column))
            for name, column in placeholder_columns.items()
        },
    )
    numbered = with_window_measures(
        materialize(due_payables), [], ["due_date", "invoice_id"], line_no=row_number()
    )
    sorted_rows = sort_array(collect_list(struct("line_no", row_html.alias("html"))))
    pages = numbered.groupBy(
        expr(f"(line_no - 1) DIV {page_size:d} + 1").alias("page_no")
    ).agg(
        count("*").alias("invoice_count"),
        F.sum("remaining_amount").alias("remaining_total"),
        array_join(sorted_rows["html"], "").alias("rows_html"),
    )
    page_values = {name: col(name).cast("string") for name in pages.columns}
    return pages.withColumn("message_html", render_template(page_template, page_values))
