-- Per account and day of the cleaned transactions.
SELECT account_id, txn_date, count(*) AS txn_count, sum(amount) AS total_amount, max(amount) AS max_amount,
       count(DISTINCT nullif(upper(trim(country, ' ')), '')) AS countries
FROM silver_transactions WHERE account_id IS NOT NULL AND txn_date IS NOT NULL
GROUP BY account_id, txn_date
