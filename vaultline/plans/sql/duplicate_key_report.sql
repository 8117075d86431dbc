-- Keys (first column, NULL included) occurring in more than one row, with distinct versions.
WITH c AS (
    SELECT 'bank_customers' AS table_name, customer_id AS key_value, count(*) AS rows,
           count(DISTINCT (customer_id, full_name, email, dob, risk_category, updated_at, source_file)) AS distinct_versions
    FROM bank_customers GROUP BY customer_id
    UNION ALL
    SELECT 'bank_accounts', account_id, count(*),
           count(DISTINCT (account_id, customer_id, account_type, status, opened_at, branch_code, source_file))
    FROM bank_accounts GROUP BY account_id
    UNION ALL
    SELECT 'bank_txns', transaction_id, count(*),
           count(DISTINCT (transaction_id, account_id, txn_date, amount, txn_type, txn_ts, country, channel, merchant,
                           memo, source_file, ingested_at))
    FROM bank_txns GROUP BY transaction_id
    UNION ALL
    SELECT 'bank_details', client_id, count(*),
           count(DISTINCT (client_id, full_name, gender, country, joined_bank, source_file))
    FROM bank_details GROUP BY client_id
)
SELECT table_name, key_value, rows, distinct_versions, distinct_versions > 1 AS conflicting FROM c WHERE rows > 1
