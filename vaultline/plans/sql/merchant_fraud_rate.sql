-- Per normalised merchant: transactions, flagged share, labelled fraud rate.
WITH t AS (
    SELECT s.transaction_id, lower(trim(s.merchant, ' ')) AS merchant, f.rules_fired, l.fraud_label
    FROM silver_transactions s
    LEFT JOIN apply_fraud_rules f ON f.transaction_id = s.transaction_id
    LEFT JOIN current_labels l ON l.transaction_id = s.transaction_id
    WHERE s.transaction_id IS NOT NULL
)
SELECT merchant, count(*) AS txn_count, count(*) FILTER (WHERE rules_fired >= 1) AS flagged_txns,
       count(fraud_label) AS labelled, count(*) FILTER (WHERE fraud_label = 1) AS frauds,
       count(*) FILTER (WHERE rules_fired >= 1) / count(*) AS flagged_share,
       CASE WHEN count(fraud_label) > 0 THEN count(*) FILTER (WHERE fraud_label = 1) / count(fraud_label) END AS fraud_rate
FROM t GROUP BY merchant
