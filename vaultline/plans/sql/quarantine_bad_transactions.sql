-- Cleaned transactions that cannot be used downstream, with raw text and reasons.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY ingested_at DESC NULLS LAST, transaction_id DESC NULLS LAST, account_id DESC NULLS LAST,
                 txn_date DESC NULLS LAST, amount DESC NULLS LAST, txn_type DESC NULLS LAST, txn_ts DESC NULLS LAST,
                 country DESC NULLS LAST, channel DESC NULLS LAST, merchant DESC NULLS LAST, memo DESC NULLS LAST,
                 source_file DESC NULLS LAST
    ) AS rn
    FROM bank_txns
),
k AS (
    SELECT transaction_id, account_id, amount AS raw_amount, txn_date AS raw_txn_date, txn_ts,
        CASE WHEN regexp_full_match(trim(replace(amount, ',', ''), ' '), '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN 1 END AS amount_ok,
        CASE WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND txn_date NOT LIKE '0000%'
             AND try_strptime(txn_date, '%Y-%m-%d') IS NOT NULL THEN 1 END AS date_ok
    FROM ranked WHERE rn = 1
),
r AS (
    SELECT transaction_id, account_id, raw_amount, raw_txn_date,
        list_filter([
            CASE WHEN transaction_id IS NULL THEN 'null_transaction_id' END,
            CASE WHEN account_id IS NULL OR trim(account_id, ' ') = '' THEN 'null_account_id' END,
            CASE WHEN amount_ok IS NULL THEN 'bad_amount' END,
            CASE WHEN date_ok IS NULL THEN 'bad_date' END,
            CASE WHEN txn_ts IS NULL THEN 'null_txn_ts' END
        ], lambda x: x IS NOT NULL) AS reasons
    FROM k
)
SELECT * FROM r WHERE len(reasons) > 0
