SELECT table_name, row_count, declared_primary_key, duplicate_keys,
       (SELECT count(*) FROM $audit_fk_violations WHERE child_table = inventory.table_name) AS fk_violations,
       CASE table_name
           WHEN 'fact_headcount_monthly' THEN (SELECT count(*) FROM $range_headcount_fte)
           WHEN 'fact_utilization_monthly' THEN (SELECT count(*) FROM $range_utilization)
           WHEN 'fact_invoice' THEN (SELECT count(*) FROM $range_invoice)
           ELSE 0
       END AS out_of_range_rows
FROM $audit_table_inventory AS inventory JOIN $audit_primary_keys USING (table_name)
