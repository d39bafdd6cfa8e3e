SELECT cell.table_name AS child_table, cell.row_key, child_column,
       'dim_' || replace(child_column, '_id', '') AS parent_table, missing_value
FROM (
    UNPIVOT $keyed_rows ON account_id, department_id, region_id, customer_id, project_id
    INTO NAME child_column VALUE missing_value
) AS cell
ANTI JOIN $keyed_rows AS parent
    ON parent.table_name = 'dim_' || replace(child_column, '_id', '') AND parent.row_key = missing_value
