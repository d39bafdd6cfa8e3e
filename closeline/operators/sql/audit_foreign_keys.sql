SELECT child_table, child_column, 'dim_' || replace(child_column, '_id', '') AS parent_table,
       child_column AS parent_column, count(missing_value) AS orphan_rows, count(DISTINCT missing_value) AS missing_keys
FROM (SELECT table_name AS child_table, unnest(links) AS child_column FROM $declared_tables)
LEFT JOIN $audit_fk_violations USING (child_table, child_column)
GROUP BY child_table, child_column
