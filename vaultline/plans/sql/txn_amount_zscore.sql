-- Amount z-score against the account's statistics.
SELECT transaction_id, account_id, amount,
       CASE WHEN stddev_txn_amount <> 0 THEN (amount - avg_txn_amount) / stddev_txn_amount END AS zscore
FROM gold_fact_transactions
