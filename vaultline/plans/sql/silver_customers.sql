-- Latest version per customer id by the day-first update date (unparseable
-- oldest; ties broken by the row's values, largest first).
WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(updated_at, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND updated_at NOT LIKE '%-0000'
             THEN CAST(try_strptime(updated_at, '%d-%m-%Y') AS DATE) END AS updated_date,
        CASE WHEN regexp_full_match(dob, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND dob NOT LIKE '%-0000'
             THEN CAST(try_strptime(dob, '%d-%m-%Y') AS DATE) END AS dob_date
    FROM bank_customers
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_date DESC NULLS LAST, customer_id DESC NULLS LAST, full_name DESC NULLS LAST,
                 email DESC NULLS LAST, dob DESC NULLS LAST, risk_category DESC NULLS LAST,
                 updated_at DESC NULLS LAST, source_file DESC NULLS LAST
    ) AS rn
    FROM parsed
)
SELECT customer_id, full_name, lower(trim(email, ' ')) AS email, dob_date AS dob,
       lower(trim(risk_category, ' ')) AS risk_category, updated_date AS updated_at, source_file
FROM ranked WHERE rn = 1
