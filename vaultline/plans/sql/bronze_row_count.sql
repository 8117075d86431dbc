-- Rows of each landed source table.
SELECT 'customer' AS source, count(*) AS row_count FROM bank_customers
UNION ALL SELECT 'account', count(*) FROM bank_accounts
UNION ALL SELECT 'bank_details', count(*) FROM bank_details
UNION ALL SELECT 'transactions', count(*) FROM bank_txns
