-- Per rule over labelled transactions: flagged, true positives, precision, recall.
WITH j AS (SELECT f.*, l.fraud_label FROM apply_fraud_rules f JOIN current_labels l ON l.transaction_id = f.transaction_id),
r AS (
    SELECT 'high_value' AS rule, flag_high_value = 1 AS hit, fraud_label FROM j
    UNION ALL SELECT 'frequency_spike', flag_frequency_spike = 1, fraud_label FROM j
    UNION ALL SELECT 'unusual_country', flag_unusual_country = 1, fraud_label FROM j
    UNION ALL SELECT 'failed_logins', flag_failed_logins = 1, fraud_label FROM j
    UNION ALL SELECT 'any_rule', rules_fired >= 1, fraud_label FROM j
),
pos AS (SELECT count(*) FILTER (WHERE fraud_label = 1) AS p FROM j)
SELECT rule, count(*) FILTER (WHERE hit) AS flagged, count(*) FILTER (WHERE hit AND fraud_label = 1) AS true_positives,
       CASE WHEN count(*) FILTER (WHERE hit) > 0
            THEN count(*) FILTER (WHERE hit AND fraud_label = 1) / count(*) FILTER (WHERE hit) END AS precision,
       CASE WHEN any_value(pos.p) > 0 THEN count(*) FILTER (WHERE hit AND fraud_label = 1) / any_value(pos.p) END AS recall
FROM r, pos GROUP BY rule
