-- Per normalised country: rows, accounts, amount and new-country alerts.
WITH t AS (SELECT nullif(upper(trim(country, ' ')), '') AS country, account_id, amount FROM silver_transactions),
base AS (
    SELECT country, count(*) AS txn_count, count(DISTINCT account_id) AS accounts, sum(amount) AS total_amount
    FROM t GROUP BY country
),
alerts AS (SELECT country, count(*) AS n FROM unusual_country GROUP BY country)
SELECT b.country, b.txn_count, b.accounts, b.total_amount, coalesce(a.n, 0) AS new_country_alerts
FROM base b LEFT JOIN alerts a ON a.country IS NOT DISTINCT FROM b.country
