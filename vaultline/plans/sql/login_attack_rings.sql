-- Customers linked through devices with failed logins of two or more customers.
WITH RECURSIVE once AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY login_id ORDER BY ingested_at) AS rn FROM logins) WHERE rn = 1
),
attack AS (SELECT device_id FROM once WHERE success = false GROUP BY device_id HAVING count(DISTINCT customer_id) > 1),
failing AS (SELECT DISTINCT device_id, customer_id FROM once JOIN attack USING (device_id) WHERE success = false),
reached AS (
    SELECT customer_id AS a, customer_id AS b FROM failing
    UNION
    SELECT r.a, g.customer_id FROM reached r JOIN failing f ON f.customer_id = r.b JOIN failing g ON g.device_id = f.device_id
),
rings AS (SELECT a AS customer_id, min(b) AS ring_id, count(DISTINCT b) AS ring_size FROM reached GROUP BY a)
SELECT customer_id, ring_id, ring_size,
       count(*) FILTER (WHERE success = false) AS failed_logins, count(*) FILTER (WHERE success = true) AS successful_logins
FROM rings JOIN once USING (customer_id) JOIN attack USING (device_id) GROUP BY ALL
