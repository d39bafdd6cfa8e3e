FROM (SELECT table_name, row_key AS key_value, count(*) AS duplicate_count FROM $keyed_rows GROUP BY ALL)
WHERE duplicate_count >= 2
