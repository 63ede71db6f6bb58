"""Stream the three feeds into the ledger, applying each batch on top of the previous version."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from duebook.jobs.intake import ingest_submissions
from duebook.jobs.maintenance import apply_updates
from duebook.jobs.netting import net_requests
from duebook.schema import NETTING_REQUESTS, SUBMISSIONS, UPDATES
from duebook.streaming.runner import StreamRunner


def start_intake(runner: StreamRunner) -> StreamingQuery:
    """Ingest invoice submissions, which arrive in ``submission_id`` order."""
    return runner.start(runner.read(SUBMISSIONS), ingest_submissions)


def start_netting(runner: StreamRunner) -> StreamingQuery:
    """Process netting requests, which arrive in ``request_id`` order."""
    return runner.start(runner.read(NETTING_REQUESTS), net_requests)


def start_updates(runner: StreamRunner) -> StreamingQuery:
    """Apply keyed updates, which may be duplicated or arrive out of order."""
    return runner.start(runner.read(UPDATES), apply_updates)
