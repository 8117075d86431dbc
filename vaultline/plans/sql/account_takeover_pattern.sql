-- Transactions within 24 hours after a success preceded by 3+ failures in the 24 hours before it.
WITH logins_once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY login_id ORDER BY ingested_at) AS rn FROM logins) WHERE rn = 1
),
suspects AS (
    SELECT s.login_id, s.customer_id, s.login_ts,
           (SELECT count(*) FROM logins_once f WHERE f.customer_id = s.customer_id AND f.success = false
              AND f.login_ts >= s.login_ts - INTERVAL 24 HOUR AND f.login_ts < s.login_ts) AS failures_before
    FROM logins_once s WHERE s.success = true AND s.login_ts IS NOT NULL
)
SELECT s.login_id, s.customer_id, s.login_ts, s.failures_before, t.transaction_id, t.account_id, t.txn_ts, t.amount
FROM suspects s
JOIN silver_accounts a ON a.customer_id = s.customer_id
JOIN silver_transactions t ON t.account_id = a.account_id
WHERE s.failures_before >= 3 AND t.txn_ts >= s.login_ts AND t.txn_ts <= s.login_ts + INTERVAL 24 HOUR
