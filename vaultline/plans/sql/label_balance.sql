-- Gold rows per current label (NULL unlabelled) with their share, plus labels naming no gold row.
WITH g AS (SELECT g.transaction_id, l.fraud_label FROM gold_fact_transactions g
           LEFT JOIN current_labels l ON l.transaction_id = g.transaction_id),
per AS (SELECT fraud_label AS label_value, count(*) AS rows FROM g GROUP BY fraud_label),
unmatched AS (
    SELECT count(*) AS rows FROM current_labels l
    WHERE NOT EXISTS (SELECT 1 FROM gold_fact_transactions g WHERE g.transaction_id = l.transaction_id)
)
SELECT label_value, rows, rows / sum(rows) OVER () AS share FROM per
UNION ALL
SELECT -1, rows, CAST(NULL AS DOUBLE) FROM unmatched WHERE rows > 0
