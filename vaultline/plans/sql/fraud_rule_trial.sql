-- Two rules on trial: what they flag, their precision, and what the four existing rules miss.
WITH t AS (
    SELECT s.transaction_id, s.txn_ts, f.rules_fired, l.fraud_label,
           (SELECT max(p.txn_ts) FROM silver_transactions p WHERE p.account_id = s.account_id AND p.txn_ts < s.txn_ts) AS before
    FROM silver_transactions s
    JOIN apply_fraud_rules f ON f.transaction_id IS NOT DISTINCT FROM s.transaction_id
    LEFT JOIN current_labels l ON l.transaction_id = s.transaction_id
),
flagged AS (
    SELECT 'night' AS rule, hour(txn_ts) < 5 AS hit, * FROM t
    UNION ALL
    SELECT 'dormant_wakeup', txn_ts >= before + INTERVAL 30 DAY, * FROM t
)
SELECT rule, count(*) FILTER (WHERE hit) AS flagged, count(*) FILTER (WHERE hit AND rules_fired = 0) AS new_alerts,
       count(fraud_label) FILTER (WHERE hit) AS labelled, count(*) FILTER (WHERE hit AND fraud_label = 1) AS true_positives,
       CASE WHEN count(fraud_label) FILTER (WHERE hit) > 0
            THEN count(*) FILTER (WHERE hit AND fraud_label = 1) / count(fraud_label) FILTER (WHERE hit) END AS precision,
       count(*) FILTER (WHERE hit AND fraud_label = 1 AND rules_fired = 0) AS new_frauds
FROM flagged GROUP BY rule
