"""Accounts receivable and payable on Spark: ingestion, aging, netting, reminders and reporting."""

from duebook.ledger import Ledger
from duebook.schema import AP, AR
from duebook.session import build_session
from duebook.sources.files import read_ledger
from duebook.sources.store import TableStore

__all__ = ["AP", "AR", "Ledger", "TableStore", "build_session", "read_ledger"]
