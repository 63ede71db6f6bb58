-- uses: ledger balances netting
SELECT request_id, coalesce(refusal, if(netted_amount > 0, 'NETTED', 'NOTHING_TO_NET')) AS outcome,
       open_ar, open_ap, netted_amount
FROM offsets
