WITH t AS (SELECT transaction_id, account_id, txn_ts, amount, txn_type FROM silver_transactions WHERE account_id IS NOT NULL AND txn_ts IS NOT NULL),
small AS (SELECT account_id, txn_ts FROM t WHERE amount > 0 AND amount <= 10),
incoming AS (SELECT account_id, txn_ts FROM t WHERE txn_type IN ('credit', 'deposit') AND amount >= 500)
SELECT 'card_testing' AS pattern, c.transaction_id, c.account_id, max(a.txn_ts) AS started_at, c.txn_ts, c.amount
FROM t c JOIN small b ON b.account_id = c.account_id AND b.txn_ts < c.txn_ts AND b.txn_ts >= c.txn_ts - INTERVAL 24 HOUR
JOIN small a ON a.account_id = c.account_id AND a.txn_ts < b.txn_ts AND a.txn_ts >= c.txn_ts - INTERVAL 24 HOUR
WHERE c.amount >= 100 GROUP BY ALL
UNION ALL
SELECT 'pass_through', c.transaction_id, c.account_id, max(a.txn_ts), c.txn_ts, c.amount
FROM t c JOIN incoming a ON a.account_id = c.account_id AND a.txn_ts < c.txn_ts AND a.txn_ts >= c.txn_ts - INTERVAL 24 HOUR
WHERE c.txn_type IN ('transfer', 'withdrawal') AND c.amount >= 500 GROUP BY ALL
