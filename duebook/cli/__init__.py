"""CLI with one subcommand per job. A failed job publishes nothing and exits with status 1."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from duebook.cli import changing, reading
from duebook.cli.commands import Commands
from duebook.plans.scratch import scratch_scope
from duebook.session import build_session

_log = logging.getLogger("duebook")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(prog="duebook", description=__doc__)
    commands = Commands(parser)
    changing.add_commands(commands)
    reading.add_commands(commands)
    args = parser.parse_args(argv)
    try:
        with scratch_scope():
            args.run(spark or build_session(), args)
    except Exception:
        _log.exception("%s failed", args.command)
        return 1
    return 0
