-- Failures bringing the customer's failures in the trailing 24 hours to 3 or more.
WITH logins_once AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY login_id ORDER BY ingested_at) AS rn FROM logins
    ) WHERE rn = 1
),
failures AS (SELECT login_id, customer_id, login_ts FROM logins_once WHERE success = false)
SELECT f.login_id, f.customer_id, f.login_ts,
       (SELECT count(*) FROM failures g
        WHERE g.customer_id = f.customer_id AND g.login_ts BETWEEN f.login_ts - INTERVAL 24 HOUR AND f.login_ts) AS failures_24h
FROM failures f
WHERE (SELECT count(*) FROM failures g
       WHERE g.customer_id = f.customer_id AND g.login_ts BETWEEN f.login_ts - INTERVAL 24 HOUR AND f.login_ts) >= 3
