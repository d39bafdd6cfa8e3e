SELECT table_name, count(row_key) AS row_count
FROM $declared_tables LEFT JOIN $keyed_rows USING (table_name)
GROUP BY ALL
