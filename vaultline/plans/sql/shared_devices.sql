-- Devices used by two or more customers, over logins deduplicated by id.
WITH logins_once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY login_id ORDER BY ingested_at) AS rn FROM logins) WHERE rn = 1
)
SELECT device_id, count(DISTINCT customer_id) AS customers, count(*) AS logins,
       count(*) FILTER (WHERE success = false) AS failed_logins, min(login_ts) AS first_seen, max(login_ts) AS last_seen
FROM logins_once WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(DISTINCT customer_id) >= 2
