-- One row per client id (ties broken by the row's values, largest first);
-- join date as the first valid of year-month-day, day-month-year,
-- month-day-year with one- or two-digit day and month.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY client_id
        ORDER BY client_id DESC NULLS LAST, full_name DESC NULLS LAST, gender DESC NULLS LAST,
                 country DESC NULLS LAST, joined_bank DESC NULLS LAST, source_file DESC NULLS LAST
    ) AS rn
    FROM bank_details
),
kept AS (SELECT * FROM ranked WHERE rn = 1)
SELECT
    client_id,
    full_name,
    lower(trim(gender, ' ')) AS gender,
    lower(trim(country, ' ')) AS country,
    coalesce(
        CASE WHEN regexp_full_match(joined_bank, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND joined_bank NOT LIKE '0000%'
             THEN CAST(try_strptime(joined_bank, '%Y-%m-%d') AS DATE) END,
        CASE WHEN regexp_full_match(joined_bank, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND joined_bank NOT LIKE '%-0000'
             THEN CAST(try_strptime(joined_bank, '%d-%m-%Y') AS DATE) END,
        CASE WHEN regexp_full_match(joined_bank, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') AND joined_bank NOT LIKE '%-0000'
             THEN CAST(try_strptime(joined_bank, '%m-%d-%Y') AS DATE) END
    ) AS joined_bank,
    source_file
FROM kept
