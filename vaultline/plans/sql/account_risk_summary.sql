-- Per non-NULL gold account: activity, amount and rule counts.
SELECT g.account_id, any_value(g.account_type) AS account_type, any_value(g.status) AS status,
       count(*) AS txn_count, sum(g.amount) AS total_amount,
       sum(f.flag_high_value) AS high_value_txns, sum(f.flag_frequency_spike) AS spike_txns,
       sum(f.flag_unusual_country) AS new_country_txns, sum(f.flag_failed_logins) AS failed_login_txns,
       count(*) FILTER (WHERE f.rules_fired >= 1) AS flagged_txns
FROM gold_fact_transactions g JOIN apply_fraud_rules f ON f.transaction_id IS NOT DISTINCT FROM g.transaction_id
WHERE g.account_id IS NOT NULL GROUP BY g.account_id
