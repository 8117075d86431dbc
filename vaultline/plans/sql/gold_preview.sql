-- The ten gold rows with the smallest transaction ids (NULL last).
SELECT * FROM gold_fact_transactions ORDER BY transaction_id NULLS LAST LIMIT 10
