-- Channels whose share of an account's transactions differs by half or more between the last week and before.
WITH t AS (
    SELECT account_id, lower(trim(channel, ' ')) AS channel, txn_date > (SELECT max(txn_date) FROM silver_transactions WHERE account_id IS NOT NULL) - 7 AS recent
    FROM silver_transactions WHERE account_id IS NOT NULL AND txn_date IS NOT NULL
),
totals AS (SELECT account_id, count(*) FILTER (WHERE recent) AS w, count(*) FILTER (WHERE NOT recent) AS h FROM t GROUP BY account_id),
used AS (SELECT account_id, channel, count(*) FILTER (WHERE recent) AS cw, count(*) FILTER (WHERE NOT recent) AS ch FROM t GROUP BY ALL)
SELECT u.account_id, channel, cw AS week_txns, cw / w AS week_share, ch / h AS history_share
FROM used u JOIN totals USING (account_id)
WHERE w >= 3 AND h >= 5 AND 2 * abs(cw * h - ch * w) >= w * h
