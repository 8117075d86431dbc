-- Labelled fraud rate per segment, with subtotals per dimension and overall.
SELECT CASE grouping(account_type, txn_type, risk_category)
           WHEN 0 THEN 'all3' WHEN 3 THEN 'account_type' WHEN 5 THEN 'txn_type' WHEN 6 THEN 'risk_category'
           ELSE 'total' END AS level,
       account_type, txn_type, risk_category, count(*) AS labelled, count(*) FILTER (WHERE fraud_label = 1) AS frauds,
       count(*) FILTER (WHERE fraud_label = 1) / count(*) AS fraud_rate
FROM labeled_gold_training_set
GROUP BY GROUPING SETS ((account_type, txn_type, risk_category), (account_type), (txn_type), (risk_category), ())
