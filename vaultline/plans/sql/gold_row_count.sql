-- Rows of the gold fact.
SELECT count(*) AS row_count FROM gold_fact_transactions
