-- Per cleaned (country, gender) of the client table.
SELECT country, gender, count(*) AS clients, min(joined_bank) AS first_joined, max(joined_bank) AS last_joined,
       count(*) FILTER (WHERE joined_bank IS NULL) AS unknown_join
FROM silver_clients GROUP BY country, gender
