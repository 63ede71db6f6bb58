"""Commands that modify a ledger."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from duebook.cli.commands import Commands, day, letter, letter_from_args, run_time
from duebook.jobs import maintenance
from duebook.jobs.close import close_day
from duebook.jobs.intake import ingest_submissions
from duebook.jobs.journal import post_journal
from duebook.jobs.loading import append_books, load_ledger, reset_ledger
from duebook.jobs.netting import net_pair, net_requests, net_single_pairs
from duebook.jobs.payments import record_payments
from duebook.schema import (
    NETTING_REQUESTS,
    PARTNERS,
    PAYMENTS,
    SUBMISSIONS,
    UPDATES,
    load_feed,
)
from duebook.sources.csv import read_export
from duebook.sources.files import FEED_FORMATS, read_feed, read_load_lines
from duebook.sources.store import Draft, Run, TableStore, attach_ledger, write_ledger
from duebook.streaming import alerts, feeds, live_tables
from duebook.streaming.runner import StreamRunner

_FEED_JOBS = {
    "ingest": (SUBMISSIONS, ingest_submissions, "take in submitted invoice forms"),
    "pay": (
        load_feed(PAYMENTS),
        record_payments,
        "record payments against stored invoices",
    ),
    "net": (NETTING_REQUESTS, net_requests, "carry out netting requests"),
    "update": (UPDATES, maintenance.apply_updates, "apply keyed changes"),
    "upsert-partners": (
        load_feed(PARTNERS),
        maintenance.upsert_partners,
        "merge in partners",
    ),
}
_LEDGER_JOBS = {
    "net-all": (net_single_pairs, "net every company with one account on each side"),
    "repair-statuses": (
        maintenance.repair_statuses,
        "set invoice statuses from the payments",
    ),
    "merge-partners": (
        maintenance.merge_duplicate_partners,
        "fold duplicate accounts into one",
    ),
}
_MAINTENANCE_JOBS = {
    "refresh-balances": (
        maintenance.refresh_balances,
        "bring the balance table up to date",
    ),
    "compact": (Draft.compact, "join the small folders that appends have left"),
}
_LOAD_JOBS = {
    "load": (load_ledger, "fill the ledger from supplied lines"),
    "append": (append_books, "add supplied lines to the ledger under new ids"),
}
_DERIVED_TABLE_JOBS = {
    "post-journal": (post_journal, "write the double-entry journal"),
    "release-alerts": (
        alerts.release_waiting,
        "raise the alerts that wait for a slower stream",
    ),
}
_STREAMS = {
    "intake": feeds.start_intake,
    "netting": feeds.start_netting,
    "updates": feeds.start_updates,
    "balances": live_tables.start_balances,
    "cash": live_tables.start_daily_cash,
    "alerts": alerts.start_credit_alerts,
}


def add_commands(commands: Commands) -> None:
    init_parser = commands.add("init", "create or reset the six tables", _init, _store)
    source_group = init_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--tables", help="start from a copy of this folder of Parquet tables"
    )
    source_group.add_argument("--csv", help="start from this CSV export")

    for name, (_, summary) in _LOAD_JOBS.items():
        load_parser = commands.add(name, summary, _run_load_job, _store, run_time)
        load_parser.add_argument(
            "folder", help="holds load_partners, load_invoices and load_payments"
        )
    for name, (feed, _, summary) in _FEED_JOBS.items():
        feed_parser = commands.add(name, summary, _run_feed_job, _store, run_time)
        feed_parser.add_argument("path", help=f"files of {feed.name}")
        feed_parser.add_argument("--format", choices=FEED_FORMATS, default="parquet")
    for name, (_, summary) in _LEDGER_JOBS.items():
        commands.add(name, summary, _run_ledger_job, _store, run_time)
    for name, (_, summary) in _DERIVED_TABLE_JOBS.items():
        commands.add(name, summary, _run_derived_table_job, _store)
    for name, (_, summary) in _MAINTENANCE_JOBS.items():
        commands.add(name, summary, _run_maintenance_job, _store)

    pair_parser = commands.add(
        "net-pair", "net two accounts", _net_pair, _store, day, run_time
    )
    pair_parser.add_argument("customer_code")
    pair_parser.add_argument("supplier_code")

    stream_parser = commands.add("stream", "work off files as they arrive", _run_stream)
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument("store", help="folder of published versions")
    stream_parser.add_argument(
        "inbox", help="holds one folder of Parquet files per feed or table"
    )
    stream_parser.add_argument("checkpoint", help="folder for the stream's progress")
    stream_parser.add_argument(
        "--interval", help='keep running and look this often, such as "1 minute"'
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="work off a backlog so many files at a time"
    )

    close_parser = commands.add(
        "close", "update, take in, net, age and remind", _close, run_time, letter
    )
    close_parser.add_argument(
        "input", help="folder with the ledger and the three feeds"
    )
    close_parser.add_argument(
        "output", help="folder for the closed ledger and the outbox"
    )
    close_parser.add_argument(
        "--carry-on", action="store_true", help="start from the last closed ledger"
    )


def _store(command: ArgumentParser) -> None:
    command.add_argument("store", help="folder of published versions")
    command.add_argument(
        "--run-id", help="skip the job if a run with this id has been published"
    )


def _run_and_publish(
    spark: SparkSession, args: Namespace, job: Callable[..., None], *inputs: object
) -> None:
    run = Run(args.command, args.run_id) if args.run_id else None
    version = TableStore(spark, args.store).apply(job, *inputs, run=run)
    print(f"{args.store} is at version {version.number}")


def _init(spark: SparkSession, args: Namespace) -> None:
    if args.tables:
        _run_and_publish(spark, args, attach_ledger, args.tables)
    elif args.csv:
        _run_and_publish(spark, args, write_ledger, read_export(spark, args.csv))
    else:
        _run_and_publish(spark, args, reset_ledger)


def _run_load_job(spark: SparkSession, args: Namespace) -> None:
    job, _ = _LOAD_JOBS[args.command]
    _run_and_publish(spark, args, job, read_load_lines(spark, args.folder), args.now)


def _run_feed_job(spark: SparkSession, args: Namespace) -> None:
    feed, job, _ = _FEED_JOBS[args.command]
    _run_and_publish(
        spark, args, job, read_feed(spark, args.path, feed, args.format), args.now
    )


def _run_ledger_job(spark: SparkSession, args: Namespace) -> None:
    job, _ = _LEDGER_JOBS[args.command]
    _run_and_publish(spark, args, job, args.now)


def _run_derived_table_job(spark: SparkSession, args: Namespace) -> None:
    job, _ = _DERIVED_TABLE_JOBS[args.command]
    _run_and_publish(spark, args, lambda draft: job(draft, draft.ledger()))


def _run_maintenance_job(spark: SparkSession, args: Namespace) -> None:
    job, _ = _MAINTENANCE_JOBS[args.command]
    _run_and_publish(spark, args, job)


def _net_pair(spark: SparkSession, args: Namespace) -> None:
    _run_and_publish(
        spark,
        args,
        net_pair,
        args.customer_code,
        args.supplier_code,
        args.day,
        args.now,
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    runner_args = TableStore(spark, args.store), args.inbox, args.checkpoint
    runner = StreamRunner(*runner_args, args.interval, max_files=args.max_files)
    _STREAMS[args.name](runner).awaitTermination()


def _close(spark: SparkSession, args: Namespace) -> None:
    summary = close_day(
        spark, args.input, args.output, args.now, args.carry_on, letter_from_args(args)
    )
    summary.show(truncate=False)
