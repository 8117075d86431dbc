-- One label per transaction: the latest labeled_at, label 1 winning ties.
SELECT transaction_id, fraud_label, label_source, labeled_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY labeled_at DESC NULLS LAST, fraud_label DESC NULLS LAST, transaction_id DESC NULLS LAST,
                 label_source DESC NULLS LAST
    ) AS rn
    FROM fraud_labels
) WHERE rn = 1
