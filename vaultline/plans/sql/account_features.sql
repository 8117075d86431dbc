-- Per non-NULL account id of the cleaned transactions: amount mean, sample
-- deviation, transaction and amount counts.
SELECT account_id, avg(amount) AS avg_txn_amount, stddev_samp(amount) AS stddev_txn_amount,
       count(transaction_id) AS txn_count, count(amount) AS amount_count
FROM silver_transactions WHERE account_id IS NOT NULL GROUP BY account_id
