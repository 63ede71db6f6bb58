"""Post journal entries for the general ledger."""

from __future__ import annotations

from duebook.ledger import Ledger
from duebook.operators.journal import find_journal_discrepancies, postings
from duebook.sources.store import Draft, Replace

JOURNAL = "journal"


def post_journal(draft: Draft, ledger: Ledger) -> None:
    """Overwrite the ``journal`` table, so reruns do not create duplicate postings.

    Validates the written rows and raises ``ValueError`` on a discrepancy, which blocks publishing.
    """
    draft.write(Replace(JOURNAL, postings(ledger)))
    if discrepancy := find_journal_discrepancies(draft.read(JOURNAL), ledger).first():
        location = (
            f"{discrepancy.entry_type} {discrepancy.entry_id}"
            if discrepancy.entry_type
            else "control account"
        )
        raise ValueError(
            f"the journal is out by {discrepancy.difference} on {discrepancy.side} {location}"
        )
