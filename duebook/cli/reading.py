"""Read-only ledger commands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.cli.commands import Commands, day, letter, letter_from_args
from duebook.functions.dates import Period
from duebook.jobs.reminders import prepare_mailing, prepare_reminders
from duebook.ledger import Ledger
from duebook.models import allowance, anomalies, cashflow, lateness, segments
from duebook.operators import identity
from duebook.operators.aging import (
    aging,
    aging_of_both_sides,
    aging_report,
    register_views,
)
from duebook.operators.netting import companies
from duebook.operators.quality import find_ledger_violations
from duebook.plans.scratch import materialize
from duebook.reports import audit, behaviour, cash, credit, history, positions
from duebook.reports.differences import diff_versions
from duebook.schema import AR, SIDES
from duebook.sources.csv import export_ledger
from duebook.sources.files import read_ledger
from duebook.sources.jdbc import Database
from duebook.sources.outbox import Outbox
from duebook.sources.store import TableStore

# Reports grouped by the argument they take besides the ledger: none, an as-of date, or a period.
CURRENT_REPORTS = {
    "balances": (positions.partner_balances, "each partner's open amount"),
    "statements": (positions.partner_statements, "statements of account"),
    "concentration": (
        positions.balance_concentration,
        "partners ranked by open amount",
    ),
    "overpayments": (positions.overpayment_moves, "where overpayments could be moved"),
    "net-positions": (companies.net_positions, "what each company owes and is owed"),
    "methods": (cash.payments_by_method, "payments by month and method"),
    "tax": (cash.tax_summary, "tax on sales and purchases by month"),
    "exceptions": (audit.ledger_exceptions, "invoices that need a look"),
    "offsets": (audit.netting_reconciliation, "whether past offsets balance"),
    "double-payments": (audit.duplicate_payments, "payments probably entered twice"),
    "double-bills": (audit.duplicate_bills, "bills probably entered twice"),
    "number-gaps": (audit.number_gaps, "skipped invoice serials"),
    "unusual-amounts": (
        audit.unusual_amounts,
        "invoices far above the partner's median",
    ),
    "anomalies": (
        anomalies.payables_anomaly_scores,
        "supplier invoices by how unusual they are",
    ),
    "similar-names": (
        identity.similar_names,
        "customers and suppliers with nearly one name",
    ),
    "groups": (identity.related_groups, "accounts linked by tax code, email or phone"),
}
AS_OF_REPORTS = {
    "both-agings": (aging_of_both_sides, "age receivables and payables in one listing"),
    "summary": (positions.aging_summary, "open amounts per age bucket"),
    "trial-balance": (
        positions.aged_trial_balance,
        "each partner's open amount by age bucket",
    ),
    "top-overdue": (
        positions.top_overdue_customers,
        "the customers with the most overdue",
    ),
    "exposure": (credit.exposure, "open amounts against credit limits"),
    "breaches": (credit.breaches, "periods spent above the credit limit"),
    "schedule": (cash.due_schedule, "money falling due week by week"),
    "cohorts": (
        cash.collection_cohorts,
        "how fast each month's invoicing was collected",
    ),
    "behaviour": (
        behaviour.payment_behaviour,
        "how promptly each partner's invoices are settled",
    ),
    "days-to-pay": (
        behaviour.days_to_pay_quantiles,
        "median and tail of the days to settle",
    ),
    "segments": (segments.customer_segments, "four kinds of customer"),
    "late-risk": (
        lateness.late_payment_risk,
        "the chance that later invoices are paid late",
    ),
    "pay-dates": (
        lateness.payment_date_forecast,
        "when later invoices will be settled",
    ),
    "cash-forecast": (
        cashflow.open_items_forecast,
        "weekly payments expected on open invoices",
    ),
}
PERIOD_REPORTS = {
    "trend": (history.month_end_trend, "the aging at every month end"),
    "roll-rates": (history.roll_rates, "monthly moves between age buckets"),
    "daily": (history.daily_open_balance, "open and overdue amounts on every day"),
    "days-outstanding": (
        history.days_outstanding,
        "days sales and payables outstanding",
    ),
    "restatements": (history.restatements, "month ends changed by late entries"),
    "activity": (
        behaviour.active_partners,
        "partners invoiced in the last 30 and 90 days",
    ),
    "allowance": (allowance.bad_debt_allowance, "the allowance for bad debts"),
}


def add_commands(commands: Commands) -> None:
    commands.add(
        "aging",
        "age one side's invoices",
        _run_aging,
        _add_output_args,
        day,
        _add_side_arg,
    )
    report_parser = commands.add(
        "report",
        "one side as it stood on a day",
        _run_aging_report,
        _add_output_args,
        day,
        _add_side_arg,
    )
    report_parser.add_argument("--id", type=int, help="only the partner with this id")
    report_parser.add_argument("--code", help="only the partner with this code")
    sql_parser = commands.add(
        "sql", "query v_ar_aging and v_ap_aging", _run_sql, _add_output_args, day
    )
    sql_parser.add_argument("statement")
    commands.add(
        "verify", "check a ledger against its rules", _verify, _add_output_args
    )

    remind_parser = commands.add(
        "remind",
        "prepare notices and the digest",
        _run_reminders,
        _add_source_args,
        day,
        letter,
    )
    remind_parser.add_argument("outbox")
    mailing_parser = commands.add(
        "mailing",
        "prepare addressed overdue messages",
        _run_mailing,
        _add_source_args,
        day,
        letter,
    )
    mailing_parser.add_argument("outbox")
    compare_parser = commands.add(
        "compare", "list how two versions of a store differ", _compare, _add_output_args
    )
    compare_parser.add_argument("old", type=int, help="a version's number")
    compare_parser.add_argument("new", type=int, help="another version's number")
    export_parser = commands.add(
        "export", "write the six tables as CSV", _export, _add_source_args
    )
    export_parser.add_argument("folder")

    for name, (_, summary) in CURRENT_REPORTS.items():
        commands.add(name, summary, _run_current_report, _add_output_args)
    for name, (_, summary) in AS_OF_REPORTS.items():
        commands.add(name, summary, _run_as_of_report, _add_output_args, day)
    for name, (_, summary) in PERIOD_REPORTS.items():
        period_parser = commands.add(
            name, summary, _run_period_report, _add_output_args, day
        )
        period_parser.add_argument(
            "--since", type=date.fromisoformat, required=True, help="first day"
        )


def _add_source_args(command: ArgumentParser) -> None:
    command.add_argument(
        "ledger", help="a store, a folder of Parquet tables, or a JDBC url"
    )


def _add_output_args(command: ArgumentParser) -> None:
    _add_source_args(command)
    command.add_argument("--output", help="write all rows to this new Parquet folder")
    command.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def _add_side_arg(command: ArgumentParser) -> None:
    command.add_argument("--side", choices=SIDES, default=AR)


def _open_ledger(spark: SparkSession, args: Namespace) -> Ledger:
    if args.ledger.startswith("jdbc:"):
        return Database(args.ledger).ledger(spark)
    version = TableStore(spark, args.ledger).current()
    return version.ledger() if version.number else read_ledger(spark, args.ledger)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _run_aging(spark: SparkSession, args: Namespace) -> None:
    _write_or_show(aging(_open_ledger(spark, args), args.side, args.day), args)


def _run_aging_report(spark: SparkSession, args: Namespace) -> None:
    _write_or_show(
        aging_report(
            _open_ledger(spark, args), args.side, args.day, args.id, args.code
        ),
        args,
    )


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    register_views(_open_ledger(spark, args), args.day)
    _write_or_show(spark.sql(args.statement), args)


def _verify(spark: SparkSession, args: Namespace) -> None:
    violations = materialize(find_ledger_violations(_open_ledger(spark, args)))
    _write_or_show(violations, args)
    if not violations.isEmpty():
        raise ValueError(f"the ledger has {violations.count()} violations")


def _run_reminders(spark: SparkSession, args: Namespace) -> None:
    prepare_reminders(
        Outbox(spark, args.outbox),
        _open_ledger(spark, args),
        args.day,
        letter_from_args(args),
    )


def _run_mailing(spark: SparkSession, args: Namespace) -> None:
    prepare_mailing(
        Outbox(spark, args.outbox),
        _open_ledger(spark, args),
        args.day,
        letter_from_args(args),
    )


def _compare(spark: SparkSession, args: Namespace) -> None:
    store = TableStore(spark, args.ledger)
    _write_or_show(
        diff_versions(store.version(args.old), store.version(args.new)), args
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    export_ledger(_open_ledger(spark, args), args.folder)


def _run_current_report(spark: SparkSession, args: Namespace) -> None:
    build_report, _ = CURRENT_REPORTS[args.command]
    _write_or_show(build_report(_open_ledger(spark, args)), args)


def _run_as_of_report(spark: SparkSession, args: Namespace) -> None:
    build_report, _ = AS_OF_REPORTS[args.command]
    _write_or_show(build_report(_open_ledger(spark, args), args.day), args)


def _run_period_report(spark: SparkSession, args: Namespace) -> None:
    build_report, _ = PERIOD_REPORTS[args.command]
    _write_or_show(
        build_report(_open_ledger(spark, args), Period(args.since, args.day)), args
    )
