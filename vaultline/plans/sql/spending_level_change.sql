WITH daily AS (
  SELECT account_id, txn_date AS day, sum(CAST(amount AS DECIMAL(38, 6))) AS value FROM silver_transactions
  WHERE account_id IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
), spans AS (SELECT account_id, min(day) AS first, max(day) AS last FROM daily GROUP BY ALL),
calendar AS (SELECT account_id, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
series AS (SELECT account_id, day, CAST(coalesce(value, 0) AS DOUBLE) AS value FROM calendar LEFT JOIN daily USING (account_id, day)),
varied AS (SELECT account_id, var_pop(value) * count(*) AS off FROM series GROUP BY account_id HAVING min(value) <> max(value)),
splits AS (
  SELECT account_id, day, count(*) OVER b AS n1, avg(value) OVER b AS m1, var_pop(value) OVER b AS v1,
    count(*) OVER a AS n2, avg(value) OVER a AS m2, var_pop(value) OVER a AS v2
  FROM series
  WINDOW b AS (PARTITION BY account_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    a AS (PARTITION BY account_id ORDER BY day ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), judged AS (
  SELECT account_id, day, m1, m2, 1 - (n1 * v1 + n2 * v2) / off AS explained FROM splits JOIN varied USING (account_id) WHERE n1 >= 7 AND n2 >= 7
), ranked AS (SELECT *, max(explained) OVER (PARTITION BY account_id) AS best FROM judged)
SELECT account_id, day AS change_date, m1 AS mean_before, m2 AS mean_after, explained FROM ranked
WHERE explained >= best - 1e-9 QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY day) = 1
