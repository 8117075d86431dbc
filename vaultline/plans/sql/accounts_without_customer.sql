-- Accounts whose owner is NULL or unknown, with their transaction count.
SELECT a.account_id, a.customer_id, a.account_type, a.status,
       (SELECT count(*) FROM silver_transactions t WHERE t.account_id = a.account_id) AS txn_count
FROM silver_accounts a
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = a.customer_id)
