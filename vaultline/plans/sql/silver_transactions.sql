-- Latest re-send per transaction id (NULL ids form one group; ties broken by
-- the row's values, largest first), with the date read only as yyyy-MM-dd
-- and the amount as a plain decimal after deleting commas.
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
kept AS (
    SELECT *, trim(replace(amount, ',', ''), ' ') AS amount_text FROM ranked WHERE rn = 1
)
SELECT
    transaction_id,
    account_id,
    CASE WHEN regexp_full_match(txn_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND txn_date NOT LIKE '0000%'
         THEN CAST(try_strptime(txn_date, '%Y-%m-%d') AS DATE) END AS txn_date,
    CASE WHEN regexp_full_match(amount_text, '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN CAST(amount_text AS DOUBLE) END AS amount,
    lower(trim(txn_type, ' ')) AS txn_type,
    txn_ts, country, channel, merchant, memo, source_file, ingested_at
FROM kept
