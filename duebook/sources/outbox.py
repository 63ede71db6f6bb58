"""Outbox that stores prepared messages for an external sender. No email is sent from here."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duebook.sources.store import Replace, TableStore

OVERDUE_NOTICES = "overdue_notices"
OVERDUE_MESSAGES = "overdue_messages"
UNADDRESSED_MESSAGES = "unaddressed_messages"
DUE_SOON_DIGEST = "due_soon_digest"

_MESSAGES = "messages"


class Outbox:
    """A message store partitioned by kind and run date. Partitions are published independently."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def _store(self, kind: str, run_date: date) -> TableStore:
        return TableStore(self._spark, f"{self._folder}/{kind}/{run_date.isoformat()}")

    def put(self, kind: str, run_date: date, messages: DataFrame) -> DataFrame:
        """Overwrite the partition with ``messages``, even if empty, and return the stored rows."""
        draft = self._store(kind, run_date).draft()
        draft.write(Replace(_MESSAGES, messages))
        return draft.publish().read(_MESSAGES)

    def read(self, kind: str, run_date: date) -> DataFrame:
        return self._store(kind, run_date).current().read(_MESSAGES)
