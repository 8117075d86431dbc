-- Exact AUC of the account z-score (rounded to 9 decimals, so equal scores tie)
-- against current labels, ties counting one half.
WITH s AS (
    SELECT round(z.zscore, 9) AS zscore, l.fraud_label FROM txn_amount_zscore z
    JOIN labeled_gold_training_set l ON l.transaction_id = z.transaction_id WHERE z.zscore IS NOT NULL
),
ranked AS (SELECT fraud_label, rank() OVER (ORDER BY zscore) AS r, count(*) OVER (PARTITION BY zscore) AS ties FROM s),
counts AS (SELECT count(*) FILTER (WHERE fraud_label = 1) AS p, count(*) FILTER (WHERE fraud_label = 0) AS n FROM s)
SELECT (sum(r + (ties - 1) / 2.0) FILTER (WHERE fraud_label = 1) - any_value(p) * (any_value(p) + 1) / 2.0)
           / (any_value(p) * any_value(n)) AS auc,
       any_value(p) AS positives, any_value(n) AS negatives
FROM ranked, counts
