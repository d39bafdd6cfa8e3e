-- Every rule is counted on every row. A determinant is two cells of a row, of which one or both may be blank.
WITH records AS MATERIALIZED (
    SELECT *, row_number() OVER () AS record_id FROM $distinct_records
), cells AS MATERIALIZED (
    SELECT table_name, record_id, ordinal_position AS place, column_name, record ->> column_name AS value
    FROM records JOIN information_schema.columns USING (table_name)
    WHERE NOT regexp_matches(data_type, '^(DECIMAL|TIMESTAMP)') AND column_name <> 'memo'
    UNION ALL
    SELECT table_name, record_id, 0, NULL, NULL FROM records
), combinations AS (
    SELECT table_name, one.column_name AS one, two.column_name AS two, target.column_name AS dependent,
           one.value AS value_one, two.value AS value_two, target.value, count(*) AS n
    FROM cells AS one
    JOIN cells AS two USING (table_name, record_id)
    JOIN cells AS target USING (table_name, record_id)
    WHERE (one.place = 0 OR one.place < two.place) AND target.place NOT IN (0, one.place, two.place)
    GROUP BY ALL
), holding AS MATERIALIZED (
    SELECT table_name, [name FOR name IN [one, two] IF name IS NOT NULL] AS names, dependent,
           sum(agreeing - commonest)::BIGINT AS violating_rows, sum(agreeing)::BIGINT AS table_rows
    FROM (SELECT * EXCLUDE (value, n), sum(n) AS agreeing, max(n) AS commonest FROM combinations GROUP BY ALL)
    GROUP BY table_name, one, two, dependent
    HAVING 100 * violating_rows <= table_rows
)
SELECT table_name, ifnull(array_to_string(names, ','), '') AS determinant, dependent, violating_rows, table_rows
FROM holding
WHERE NOT EXISTS (
    FROM holding AS part
    WHERE (part.table_name, part.dependent) = (holding.table_name, holding.dependent)
      AND len(part.names) < len(holding.names) AND list_has_all(holding.names, part.names)
)
