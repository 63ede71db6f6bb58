-- uses: ledger updates
SELECT *, TIMESTAMP '2026-07-27 18:00:00' AS updated_at FROM updated
