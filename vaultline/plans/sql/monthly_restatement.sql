WITH ends AS (SELECT DISTINCT CAST(date_trunc('month', ingested_at) + INTERVAL 1 MONTH AS DATE) AS as_of FROM bank_txns),
newest AS (
  SELECT as_of, transaction_id, txn_date, amount FROM bank_txns t JOIN ends e ON t.ingested_at < e.as_of
  QUALIFY row_number() OVER (PARTITION BY as_of, transaction_id ORDER BY ingested_at DESC, account_id DESC NULLS LAST, txn_date DESC NULLS LAST, amount DESC NULLS LAST) = 1
), state AS (
  SELECT as_of, coalesce('=' || transaction_id, '') AS id,
    date_trunc('month', CASE WHEN regexp_matches(txn_date, '^\d{4}-\d{2}-\d{2}$') THEN TRY_CAST(txn_date AS DATE) END) AS m,
    CASE WHEN regexp_matches(trim(replace(amount, ',', '')), '^-?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(trim(replace(amount, ',', '')) AS DOUBLE) END AS a
  FROM newest
), steps AS (SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS previous FROM ends),
before AS (SELECT steps.as_of, id, m, a FROM state JOIN steps ON state.as_of = steps.previous),
rows AS (
  SELECT coalesce(n.as_of, b.as_of) AS as_of, n.m AS new_m, b.m AS old_m, n.a AS new_a, b.a AS old_a, n.id IS NOT NULL AS now, b.id IS NOT NULL AS had
  FROM state n FULL JOIN before b ON n.as_of = b.as_of AND n.id = b.id
), parts AS (
  SELECT as_of, new_m AS txn_month, 1 AS txns, new_a AS amount, CAST(NOT had OR new_m IS DISTINCT FROM old_m AS INT) AS added, 0 AS removed,
    CAST(had AND new_m IS NOT DISTINCT FROM old_m AND new_a IS DISTINCT FROM old_a AS INT) AS corrected FROM rows WHERE now
  UNION ALL SELECT as_of, old_m, 0, NULL, 0, 1, 0 FROM rows WHERE had AND (NOT now OR new_m IS DISTINCT FROM old_m)
)
SELECT CAST(txn_month AS DATE) AS txn_month, as_of, CAST(sum(txns) AS BIGINT) AS txns, coalesce(sum(amount), 0) AS total_amount,
  CAST(sum(added) AS BIGINT) AS added, CAST(sum(removed) AS BIGINT) AS removed, CAST(sum(corrected) AS BIGINT) AS corrected
FROM parts GROUP BY ALL
