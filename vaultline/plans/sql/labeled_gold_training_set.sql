-- Gold rows with their current label.
SELECT g.*, l.fraud_label, l.label_source, l.labeled_at
FROM gold_fact_transactions g JOIN current_labels l ON g.transaction_id = l.transaction_id
