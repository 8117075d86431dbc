-- All four rules on every gold row and the number fired.
WITH logins_once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY login_id ORDER BY ingested_at) AS rn FROM logins) WHERE rn = 1
),
failures AS (SELECT login_id, customer_id, login_ts FROM logins_once WHERE success = false),
bursts AS (
    SELECT f.customer_id, f.login_ts FROM failures f
    WHERE (SELECT count(*) FROM failures g WHERE g.customer_id = f.customer_id
             AND g.login_ts BETWEEN f.login_ts - INTERVAL 24 HOUR AND f.login_ts) >= 3
),
base AS (
    SELECT g.transaction_id, g.account_id, g.txn_date, g.is_high_value, t.txn_ts
    FROM gold_fact_transactions g LEFT JOIN silver_transactions t ON t.transaction_id IS NOT DISTINCT FROM g.transaction_id
),
flags AS (
    SELECT b.transaction_id, b.account_id,
        CASE WHEN b.is_high_value = 1 THEN 1 ELSE 0 END AS flag_high_value,
        CASE WHEN EXISTS (SELECT 1 FROM frequency_spike s WHERE s.account_id = b.account_id AND s.txn_date = b.txn_date)
             THEN 1 ELSE 0 END AS flag_frequency_spike,
        CASE WHEN EXISTS (SELECT 1 FROM unusual_country u WHERE u.transaction_id = b.transaction_id) THEN 1 ELSE 0 END
            AS flag_unusual_country,
        CASE WHEN EXISTS (
            SELECT 1 FROM silver_accounts a JOIN bursts x ON x.customer_id = a.customer_id
            WHERE a.account_id = b.account_id AND x.login_ts BETWEEN b.txn_ts - INTERVAL 24 HOUR AND b.txn_ts
        ) THEN 1 ELSE 0 END AS flag_failed_logins
    FROM base b
)
SELECT *, flag_high_value + flag_frequency_spike + flag_unusual_country + flag_failed_logins AS rules_fired FROM flags
