-- Per merchant: accounts, and those that bought there in the 30 days before their first fraud.
WITH t AS (SELECT * FROM silver_transactions WHERE account_id IS NOT NULL AND txn_ts IS NOT NULL),
first_fraud AS (
    SELECT account_id, min(txn_ts) AS fraud_ts FROM t JOIN current_labels l USING (transaction_id) WHERE l.fraud_label = 1 GROUP BY account_id
)
SELECT merchant, count(DISTINCT t.account_id) AS accounts,
       count(DISTINCT CASE WHEN txn_ts >= fraud_ts - INTERVAL 30 DAY AND txn_ts < fraud_ts THEN t.account_id END) AS victims,
       count(DISTINCT CASE WHEN txn_ts >= fraud_ts - INTERVAL 30 DAY AND txn_ts < fraud_ts THEN t.account_id END) / count(DISTINCT t.account_id) AS victim_share
FROM t LEFT JOIN first_fraud USING (account_id) WHERE merchant IS NOT NULL GROUP BY merchant
