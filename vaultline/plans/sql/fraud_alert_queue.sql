-- Transactions firing two or more rules, most serious first.
SELECT row_number() OVER (ORDER BY f.rules_fired DESC, g.amount DESC NULLS LAST, f.transaction_id NULLS LAST) AS rank,
       f.transaction_id, f.account_id, g.customer_id, c.email, c.risk_category, g.amount, g.txn_date, f.rules_fired
FROM apply_fraud_rules f
JOIN gold_fact_transactions g ON g.transaction_id IS NOT DISTINCT FROM f.transaction_id
LEFT JOIN silver_customers c ON c.customer_id = g.customer_id
WHERE f.rules_fired >= 2
