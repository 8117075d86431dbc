-- Cleaned transactions whose account id matches no account exactly.
SELECT t.transaction_id, t.account_id, t.amount, t.txn_date, t.source_file,
       CASE WHEN t.account_id IS NULL OR t.account_id = '' THEN 'null_account' ELSE 'unknown_account' END AS reason
FROM silver_transactions t
WHERE NOT EXISTS (SELECT 1 FROM silver_accounts a WHERE a.account_id = t.account_id)
