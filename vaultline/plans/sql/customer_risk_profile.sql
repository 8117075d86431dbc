-- Per known customer: accounts, activity, flagged and fraud transactions, failed logins.
WITH logins_once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY login_id ORDER BY ingested_at) AS rn FROM logins) WHERE rn = 1
),
acc AS (SELECT customer_id, count(*) AS n FROM silver_accounts WHERE customer_id IS NOT NULL GROUP BY customer_id),
act AS (
    SELECT g.customer_id, count(*) AS txn_count, sum(g.amount) AS total_amount,
           count(*) FILTER (WHERE f.rules_fired >= 1) AS flagged_txns,
           count(*) FILTER (WHERE l.fraud_label = 1) AS fraud_txns
    FROM gold_fact_transactions g
    LEFT JOIN apply_fraud_rules f ON f.transaction_id IS NOT DISTINCT FROM g.transaction_id
    LEFT JOIN current_labels l ON l.transaction_id = g.transaction_id
    WHERE g.customer_id IS NOT NULL GROUP BY g.customer_id
),
fails AS (SELECT customer_id, count(*) AS n FROM logins_once WHERE success = false GROUP BY customer_id)
SELECT c.customer_id, c.risk_category, coalesce(acc.n, 0) AS accounts, coalesce(act.txn_count, 0) AS txn_count,
       act.total_amount, coalesce(act.flagged_txns, 0) AS flagged_txns, coalesce(fails.n, 0) AS failed_logins,
       coalesce(act.fraud_txns, 0) AS fraud_txns
FROM silver_customers c
LEFT JOIN acc ON acc.customer_id = c.customer_id
LEFT JOIN act ON act.customer_id = c.customer_id
LEFT JOIN fails ON fails.customer_id = c.customer_id
WHERE c.customer_id IS NOT NULL
