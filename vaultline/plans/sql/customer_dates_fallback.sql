-- Every customer row with dates read day-first, else ISO.
SELECT customer_id, source_file,
    coalesce(
        CASE WHEN regexp_full_match(dob, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND dob NOT LIKE '%-0000'
             THEN CAST(try_strptime(dob, '%d-%m-%Y') AS DATE) END,
        CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND dob NOT LIKE '0000%'
             THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END) AS dob,
    coalesce(
        CASE WHEN regexp_full_match(updated_at, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND updated_at NOT LIKE '%-0000'
             THEN CAST(try_strptime(updated_at, '%d-%m-%Y') AS DATE) END,
        CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND updated_at NOT LIKE '0000%'
             THEN CAST(try_strptime(updated_at, '%Y-%m-%d') AS DATE) END) AS updated_at
FROM bank_customers
