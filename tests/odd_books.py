"""Generate random ledgers with intentionally invalid data. All data is synthetic.

Only the invariants the readers rely on hold: ids are unique, required ledger columns are non-null,
and updates sharing an id are exact duplicates. The data includes duplicate codes, orphaned rows,
zero and negative amounts, widely spread dates and many ties. It is also skewed: one partner and
one invoice each account for a third of the child rows.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from random import Random

from duebook.schema import (
    AP,
    AR,
    ENTITIES,
    INVOICES,
    PARTNERS,
    PAYMENT_METHODS,
    SIDES,
    STATUSES,
    TABLES,
    Table,
    name_for_side,
)
from tests.books import TODAY, LedgerBuilder

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NULL",
    "  padded  ",
    'say "hi", twice ""',
    '"',
    "back\\slash\\",
    "\\N",
    "two\nlines",
    "carriage\r\nreturn\r",
    "#hash",
    "A & <B> 'c' 100% {due_date} %s",
    "Hoà Bình 🙂",
    "Hoà Bình",
    "00123",
]
_NAMES = [
    "Đông Á Timber",
    "dong a timber.",
    "DONG-A TIMBERS",
    "Đông Á Timbor",
    "Dong A Timbre",
    "ong A Timber",
    "Short 1",
    "Shorty 12",
    "Shorty 1",
    "A & <B> 'c' {due_date} %s",
]
_AMOUNTS = [
    "100",
    "100",
    "100",
    "250.50",
    "0.01",
    "1000",
    "40",
    "60",
    "63000000",
    "0",
    "-40",
]
_RAW_NUMBER_INPUTS = [
    *("100", " 10.004 ", "+1.25", "0.083333", "0.1", "0.5", "0", "-0", "-5"),
    *("0.005", "0.0049995", "0.004", "0.0499999", "0.0000004", "-0.0000004"),
    *(
        "9999999999999999.99",
        "9999999999999999.995",
        "15" + "0" * 17,
        "9" * 18 + ".9999995",
    ),
    *("1" + "0" * 60, "-1" + "0" * 60, "0" * 80 + "12", "1." + "9" * 80),
    *("1,000", "1e3", ".5", "5.", "NaN", "\t7", "7\n", "٣", "", None),
]
_RAW_DATE_INPUTS = [
    *("2026-07-27", " 2024-02-29 ", "0001-01-01", "9999-12-31", "1582-10-10"),
    *(
        "2026-02-29",
        "2026-7-4",
        "2026",
        "0000-01-01",
        "2026-07-27\n",
        "2026-07-27 10:00",
        "",
        None,
    ),
]


class _RandomLedgerGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)
        self.books = LedgerBuilder()
        self.partner_ids = [1, *self.random.sample(range(2, 90), 27), 2**40, -3]
        self.invoice_ids = [7, *self.random.sample(range(8, 2000), 297), 2**62, -1]

    def pick(self, *values):
        return self.random.choice(values)

    def rarely(self, rare_value, default, probability=0.15):
        return rare_value if self.random.random() < probability else default

    def retyped(self, text: str) -> str:
        return self.pick(text, text, text.lower(), text + "  ")

    def day(self) -> date:
        boundary_date = self.pick(
            date(2024, 6, 30), date(2026, 3, 31), date(2026, 6, 30), TODAY
        )
        return self.rarely(
            boundary_date, TODAY - timedelta(self.random.randint(-60, 850)), 0.3
        )

    def entered(self, day: date) -> datetime:
        day += timedelta(self.pick(0, 0, 0, 1, 7, 8, 45, -40))
        return datetime.combine(
            day, self.pick(time(), time(2, 30), time(23, 59, 59, 999_999))
        )

    def stored_key(self, table: Table) -> str:
        row = self.rarely(
            self.books.rows[table][0], self.pick(*self.books.rows[table]), 0.3
        )
        return self.retyped(row[name_for_side(table.entity.key, table.side)])

    def partners(self, side: str) -> None:
        for partner_id in self.partner_ids:
            code = f"KH-{self.rarely(self.pick(1, 2), partner_id):08d}"
            self.books.partner(
                side,
                partner_id,
                partner_code=self.rarely(code.ljust(50, "X"), self.retyped(code), 0.1),
                company_name=self.pick(*_NAMES, f"Firm number {partner_id}"),
                email=self.pick(
                    None,
                    "",
                    " ",
                    self.retyped(f"A{self.random.randrange(25)}@X.EXAMPLE"),
                ),
                phone=self.pick(
                    None, "n/a", f"+{self.random.randrange(40)}", f"({partner_id % 40})"
                ),
                address=self.pick(None, *EDGE_CASE_STRINGS),
                tax_code=self.pick(
                    None,
                    self.pick("", " "),
                    *(self.retyped(f"T{n}") for n in (0, 0, 1, partner_id)),
                ),
                credit_limit=self.pick("0", "-1", "100", "150", "1000", "70000000"),
                is_deleted=self.rarely(partner_id != 1, False, 0.1),
                created_at=self.entered(self.day()),
            )
        for partner_id in (95, 96):
            self.books.partner(
                side, partner_id, tax_code=self.retyped(f"ONLY{partner_id}")
            )
            for invoice_id in range(partner_id * 100, partner_id * 100 + 4):
                self.books.invoice(
                    side, invoice_id, partner_id, self.pick(*_AMOUNTS), self.day()
                )

    def invoices_and_payments(self, side: str) -> None:
        invoices_by_id = {}
        for invoice_id in self.invoice_ids:
            document_date, total = invoices_by_id[invoice_id] = self.day(), self.pick(
                *_AMOUNTS
            )
            serial = self.pick(
                f"{invoice_id}", f"{self.random.randrange(60):04d}", "9" * 18, "1" * 19
            )
            self.books.invoice(
                side,
                invoice_id,
                self.pick(
                    1, self.pick(*self.partner_ids), self.pick(999, *self.partner_ids)
                ),
                total,
                document_date,
                document_date + timedelta(self.pick(0, 1, 5, 6, 30, 30, 91, -3)),
                invoice_number=self.rarely(
                    self.pick(*EDGE_CASE_STRINGS), self.retyped(f"S{side}-{serial}")
                ),
                tax_amount=self.rarely("10", "0"),
                description=self.pick(
                    None, None, "Bolts", "Bolts", self.pick(*EDGE_CASE_STRINGS)
                ),
                status=self.pick(*STATUSES, "paid"),
                is_deleted=self.rarely(invoice_id != 7, False, 0.1),
                created_at=self.entered(document_date),
            )
        for _ in range(400):
            invoice_id = self.pick(
                7, self.pick(*invoices_by_id), self.pick(3000, *invoices_by_id)
            )
            document_date, total = invoices_by_id.get(invoice_id, (TODAY, "1"))
            document_date += timedelta(
                self.pick(-40, 0, 0, 3, 4, 30, 31, self.random.randrange(200))
            )
            self.books.payment(
                side,
                invoice_id,
                self.pick(total, self.pick("40", "60", "0.01", "0", "-40", "300")),
                document_date,
                payment_method=self.pick(*PAYMENT_METHODS, "netting", "ALL"),
                reference_number=self.pick(
                    None, "", " ", self.retyped(f"R{self.random.randrange(9)}")
                ),
                is_deleted=self.rarely(True, False),
                created_at=self.entered(document_date),
            )

    def submission(self) -> None:
        side = self.pick(*SIDES)
        new_number = self.retyped(f"NEW-{self.random.randrange(500)}")
        self.books.submission(
            invoice_type=self.rarely(self.pick("ar", f" {side} ", "", None), side, 0.1),
            invoice_number=self.rarely(
                self.pick(
                    self.stored_key(Table(side, INVOICES)),
                    new_number.ljust(50, "é"),
                    "N" * 51,
                    None,
                ),
                new_number,
                0.3,
            ),
            partner_code=self.rarely(
                "NOBODY", " " + self.stored_key(Table(side, PARTNERS)), 0.05
            ),
            invoice_date=self.rarely(self.pick(*_RAW_DATE_INPUTS), "2026-07-01"),
            due_date=self.rarely(self.pick(*_RAW_DATE_INPUTS), "2026-07-27"),
            amount=self.rarely(
                self.pick(*_RAW_NUMBER_INPUTS), self.pick("1.25", "0.005", "0.1"), 0.4
            ),
            tax_rate=self.rarely(self.pick(*_RAW_NUMBER_INPUTS), "0", 0.6),
            description=self.pick(
                None, " 🙂" + "x" * 249, "x" * 251, *EDGE_CASE_STRINGS
            ),
        )

    def update(self, update_id: int) -> None:
        table = self.pick(TABLES[0], *TABLES)
        values = {
            "new_company_name": ("Renamed", "", "n" * 150, "n" * 151),
            "new_email": ("new@x.example", "e" * 100, "e" * 101),
            "new_credit_limit": ("0", "100", "100", "150", "-0.01"),
            "new_due_date": (self.day(),),
            "new_status": (*STATUSES, "Paid "),
            "new_amount_paid": ("55", "0.01", "0"),
            "new_is_deleted": (True, False, False),
        }
        row = {
            name: self.rarely(self.pick(*options), None, 0.4)
            for name, options in values.items()
        }
        table_name = self.rarely(table.name.upper(), table.name, 0.03)
        key = self.rarely(self.pick(None, "NOBODY"), self.stored_key(table), 0.05)
        changed_at = datetime(2026, 3, 8, 2, self.random.randrange(20))
        for _ in range(self.pick(1, 1, 2, 3)):
            self.books.update(table_name, key, changed_at, update_id=update_id, **row)

    def line(self, entity) -> None:
        def generate_id() -> int:
            return self.rarely(1, self.random.randrange(70), 0.2)

        row = {
            field.name: generate_id()
            for field in entity.fields
            if field.type == "bigint"
        }
        row[entity.key] = self.retyped(
            self.rarely(self.pick("", " K"), f"KH-{generate_id():08d}", 0.05)
        )
        for field in entity.fields:
            edge_values = [None, None]
            edge_values += (
                ["é" * field.width, "x" * field.width + " "] if field.width else []
            )
            edge_values += ["0", "-0.01"] if field.range else []
            edge_values += [TODAY - timedelta(1)] if field.not_before else []
            if self.random.random() < 0.04:
                row[field.name] = self.pick(*edge_values)
        all_columns = [field.name for field in entity.fields]
        self.books.line(
            entity,
            self.rarely(self.pick("ar", "AR ", ""), self.pick(*SIDES), 0.05),
            omitted_columns=self.pick(
                None, [], [None, "STATUS"], all_columns, all_columns
            ),
            **row,
        )


def generate_edge_case_ledger(seed: int) -> LedgerBuilder:
    generator = _RandomLedgerGenerator(seed)
    for side in SIDES:
        generator.partners(side)
        generator.invoices_and_payments(side)
    for _ in range(900):
        generator.submission()
    for _ in range(400):
        codes = (generator.stored_key(Table(side, PARTNERS)) for side in (AR, AP))
        generator.books.request(
            *(
                generator.rarely(generator.pick(None, " " + code), code, 0.05)
                for code in codes
            ),
            netting_date=generator.pick(None, generator.day()),
        )
    for update_id in generator.random.sample(range(1000), 400):
        generator.update(update_id)
    for entity in ENTITIES:
        for _ in range(150):
            generator.line(entity)
    return generator.books
