-- One row per account id (ties broken by the row's values, largest first),
-- opening date read as yyyy-MM-dd, type and status trimmed and lower-cased.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY account_id
        ORDER BY account_id DESC NULLS LAST, customer_id DESC NULLS LAST, account_type DESC NULLS LAST,
                 status DESC NULLS LAST, opened_at DESC NULLS LAST, branch_code DESC NULLS LAST,
                 source_file DESC NULLS LAST
    ) AS rn
    FROM bank_accounts
)
SELECT
    account_id,
    customer_id,
    lower(trim(account_type, ' ')) AS account_type,
    lower(trim(status, ' ')) AS status,
    CASE WHEN regexp_full_match(opened_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND opened_at NOT LIKE '0000%'
         THEN CAST(try_strptime(opened_at, '%Y-%m-%d') AS DATE) END AS opened_at,
    branch_code,
    source_file
FROM ranked WHERE rn = 1
