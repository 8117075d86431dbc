WITH taken AS (SELECT DISTINCT coalesce('=' || transaction_id, '') AS id FROM account_takeover_pattern),
alerts AS (
  SELECT coalesce(g.customer_id, g.account_id) AS subject, g.account_id, g.amount, t.txn_ts, l.fraud_label, taken.id IS NOT NULL AS takeover, f.*
  FROM apply_fraud_rules f LEFT JOIN taken ON taken.id = coalesce('=' || f.transaction_id, '')
  JOIN gold_fact_transactions g ON g.transaction_id IS NOT DISTINCT FROM f.transaction_id
  JOIN silver_transactions t ON t.transaction_id IS NOT DISTINCT FROM f.transaction_id
  LEFT JOIN current_labels l ON l.transaction_id = f.transaction_id
  WHERE f.rules_fired >= 1 OR taken.id IS NOT NULL
), opened AS (
  SELECT *, CASE WHEN txn_ts IS NULL THEN NULL ELSE coalesce(txn_ts - lag(txn_ts) OVER w > INTERVAL 7 DAY, false)::INT END AS opens
  FROM alerts WINDOW w AS (PARTITION BY subject, txn_ts IS NULL ORDER BY txn_ts)
), numbered AS (SELECT *, sum(opens) OVER (PARTITION BY subject, txn_ts IS NULL ORDER BY txn_ts) AS number FROM opened)
SELECT subject, min(txn_ts) AS first_alert, max(txn_ts) AS last_alert, count(*) AS alerts, count(DISTINCT account_id) AS accounts,
  list_filter([
    CASE WHEN bool_or(takeover) THEN 'account_takeover' END, CASE WHEN max(flag_failed_logins) = 1 THEN 'failed_logins' END,
    CASE WHEN max(flag_frequency_spike) = 1 THEN 'frequency_spike' END, CASE WHEN max(flag_high_value) = 1 THEN 'high_value' END,
    CASE WHEN max(flag_unusual_country) = 1 THEN 'unusual_country' END
  ], lambda s: s IS NOT NULL) AS signals,
  sum(amount) AS total_amount,
  CASE WHEN max(fraud_label) = 1 THEN 'confirmed' WHEN count(fraud_label) = count(*) THEN 'cleared' ELSE 'open' END AS status
FROM numbered GROUP BY subject, txn_ts IS NULL, number
