"""Subcommand registration and shared CLI options."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from duebook.operators.reminders import ReminderTemplate


class Commands:
    """Registry of a parser's subcommands and their handlers."""

    def __init__(self, parser: ArgumentParser) -> None:
        self._parsers = parser.add_subparsers(
            dest="command", metavar="COMMAND", required=True
        )

    def add(
        self,
        name: str,
        summary: str,
        handler: Callable[[SparkSession, Namespace], None],
        *options: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        command = self._parsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        for add_option in options:
            add_option(command)
        return command


def run_time(command: ArgumentParser) -> None:
    command.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the time to stamp",
    )


def day(command: ArgumentParser) -> None:
    command.add_argument(
        "--day",
        type=date.fromisoformat,
        default=date.today(),
        help="yyyy-MM-dd, by default today",
    )


def letter(command: ArgumentParser) -> None:
    command.add_argument(
        "--template", type=Path, help="HTML file for the overdue message"
    )
    command.add_argument(
        "--contact",
        default=ReminderTemplate.contact,
        help="where customers can reach you",
    )


def letter_from_args(args: Namespace) -> ReminderTemplate:
    template = (
        args.template.read_text("utf-8") if args.template else ReminderTemplate.template
    )
    return ReminderTemplate(template, args.contact)
