-- Distinct cleaned versions per customer, ordered by the day-first update date (NULL oldest).
WITH cleaned AS (
    SELECT DISTINCT customer_id, full_name, lower(trim(email, ' ')) AS email,
        CASE WHEN regexp_full_match(dob, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND dob NOT LIKE '%-0000'
             THEN CAST(try_strptime(dob, '%d-%m-%Y') AS DATE) END AS dob,
        lower(trim(risk_category, ' ')) AS risk_category,
        CASE WHEN regexp_full_match(updated_at, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND updated_at NOT LIKE '%-0000'
             THEN CAST(try_strptime(updated_at, '%d-%m-%Y') AS DATE) END AS valid_from
    FROM bank_customers WHERE customer_id IS NOT NULL
)
SELECT customer_id,
       row_number() OVER w AS version,
       full_name, email, dob, risk_category, valid_from,
       lead(valid_from) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM cleaned
WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST, email NULLS FIRST, risk_category NULLS FIRST,
             full_name NULLS FIRST, dob NULLS FIRST)
