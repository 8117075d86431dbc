-- The high-value rule against the customer's baseline over all its gold rows.
WITH s AS (
    SELECT customer_id, avg(amount) AS cust_avg_amount, stddev_samp(amount) AS cust_stddev_amount
    FROM gold_fact_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT g.transaction_id, g.customer_id, g.amount, s.cust_avg_amount, s.cust_stddev_amount,
       CASE WHEN g.amount > s.cust_avg_amount + 2 * s.cust_stddev_amount THEN 1 ELSE 0 END AS is_high_value_customer
FROM gold_fact_transactions g LEFT JOIN s ON g.customer_id = s.customer_id
