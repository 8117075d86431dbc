-- Gold fact over the cleaned tables (given as views silver_transactions,
-- silver_accounts, silver_customers): attributes, account statistics and
-- the high-value flag.
WITH fact AS (
    SELECT t.account_id, t.transaction_id, t.txn_date, t.amount, t.txn_type,
           a.account_type, a.status, c.customer_id, c.dob, c.risk_category
    FROM silver_transactions t
    LEFT JOIN silver_accounts a ON t.account_id = a.account_id
    LEFT JOIN silver_customers c ON a.customer_id = c.customer_id
),
stats AS (
    SELECT account_id, avg(amount) AS avg_txn_amount, stddev_samp(amount) AS stddev_txn_amount,
           count(transaction_id) AS txn_count
    FROM silver_transactions WHERE account_id IS NOT NULL GROUP BY account_id
)
SELECT f.*, s.avg_txn_amount, s.stddev_txn_amount, s.txn_count,
       CASE WHEN f.amount > s.avg_txn_amount + 2 * s.stddev_txn_amount THEN 1 ELSE 0 END AS is_high_value
FROM fact f LEFT JOIN stats s ON f.account_id = s.account_id
