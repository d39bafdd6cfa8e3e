WITH readings AS (
    SELECT table_name, determinant, dependent, record ->> dependent AS found_value,
           [record ->> name FOR name IN string_split(determinant, ',') IF name <> ''] AS given,
           [ifnull(record ->> name, '<null>') FOR name IN string_split(declared_primary_key, ', ')] AS key_values
    FROM $discovered_dependencies JOIN $distinct_records USING (table_name) JOIN $declared_tables USING (table_name)
    WHERE violating_rows > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, determinant, dependent, given, found_value) AS votes FROM readings
)
SELECT table_name, array_to_string(key_values, '|') AS row_key, determinant, dependent, found_value,
       first_value(found_value) OVER by_votes AS expected_value, first_value(votes) OVER by_votes AS supporting_rows
FROM counted
WINDOW by_votes AS (PARTITION BY table_name, determinant, dependent, given ORDER BY votes DESC, found_value NULLS FIRST)
QUALIFY found_value IS DISTINCT FROM expected_value
