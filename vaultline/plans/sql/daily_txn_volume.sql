-- Per (txn_date, txn_type) of gold.
SELECT txn_date, txn_type, count(*) AS txn_count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
       count(*) FILTER (WHERE is_high_value = 1) AS high_value_count, count(DISTINCT account_id) AS accounts
FROM gold_fact_transactions GROUP BY txn_date, txn_type
