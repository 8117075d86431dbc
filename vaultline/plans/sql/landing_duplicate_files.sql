-- Files whose exact content already arrived for the same source, with the earliest copy.
WITH ranked AS (
    SELECT *, first_value(file_name) OVER w AS original_file, first_value(arrived_at) OVER w AS original_arrived_at
    FROM landing_files
    WINDOW w AS (PARTITION BY source, content ORDER BY arrived_at, file_name)
)
SELECT file_name, original_file, source, arrived_at, original_arrived_at FROM ranked WHERE file_name <> original_file
