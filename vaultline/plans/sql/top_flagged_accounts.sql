-- The 100 accounts with most flagged transactions.
SELECT CAST(row_number() OVER (ORDER BY flagged_txns DESC, total_amount DESC NULLS LAST, account_id) AS INTEGER) AS rank,
       account_id, flagged_txns, total_amount, txn_count
FROM account_risk_summary WHERE flagged_txns > 0
ORDER BY flagged_txns DESC, total_amount DESC NULLS LAST, account_id LIMIT 100
