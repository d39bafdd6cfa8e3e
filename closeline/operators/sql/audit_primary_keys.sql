SELECT table_name, declared_primary_key, count(key_value) AS duplicate_keys
FROM $declared_tables LEFT JOIN $audit_duplicate_grain USING (table_name)
GROUP BY ALL
