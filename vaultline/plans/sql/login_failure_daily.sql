-- Per customer and UTC day of the deduplicated logins.
WITH logins_once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY login_id ORDER BY ingested_at) AS rn FROM logins) WHERE rn = 1
)
SELECT customer_id, CAST(login_ts AS DATE) AS login_day, count(*) AS attempts,
       count(*) FILTER (WHERE success = false) AS failures, count(*) FILTER (WHERE success IS NULL) AS unknown,
       count(DISTINCT lower(trim(channel, ' '))) AS channels
FROM logins_once GROUP BY customer_id, CAST(login_ts AS DATE)
