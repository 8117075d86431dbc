-- Transactions whose account's amount in the trailing hour [t - 1h, t] exceeds
-- three times its mean amount per active UTC hour, with 3+ transactions in the hour.
WITH rows AS (
    SELECT transaction_id, account_id, txn_ts, amount FROM silver_transactions
    WHERE account_id IS NOT NULL AND txn_ts IS NOT NULL AND amount IS NOT NULL
),
base AS (
    SELECT account_id, sum(amount) / count(DISTINCT floor(epoch_us(txn_ts) / 3600000000)) AS mean_hourly_amount
    FROM rows GROUP BY account_id
),
w AS (
    SELECT r.transaction_id, r.account_id, r.txn_ts, r.amount,
           (SELECT sum(o.amount) FROM rows o WHERE o.account_id = r.account_id
              AND o.txn_ts BETWEEN r.txn_ts - INTERVAL 1 HOUR AND r.txn_ts) AS trailing_amount,
           (SELECT count(*) FROM rows o WHERE o.account_id = r.account_id
              AND o.txn_ts BETWEEN r.txn_ts - INTERVAL 1 HOUR AND r.txn_ts) AS trailing_count
    FROM rows r
)
SELECT w.*, b.mean_hourly_amount FROM w JOIN base b ON b.account_id = w.account_id
WHERE w.trailing_count >= 3 AND w.trailing_amount > 3 * b.mean_hourly_amount
