WITH customers AS (
    SELECT customer_id FROM dim_customer WHERE region_id IS NULL OR region_id IN (SELECT region_id FROM dim_region)
),
projects AS (
    SELECT project_id FROM dim_project
    WHERE (region_id IS NULL OR region_id IN (SELECT region_id FROM dim_region))
      AND (customer_id IS NULL OR customer_id IN (FROM customers))
)
SELECT table_name,
       CASE WHEN account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM dim_account) THEN 'account_id'
            WHEN department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM dim_department)
                THEN 'department_id'
            WHEN region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM dim_region) THEN 'region_id'
            WHEN customer_id IS NOT NULL AND customer_id NOT IN (FROM customers) THEN 'customer_id'
            WHEN project_id IS NOT NULL AND project_id NOT IN (FROM projects) THEN 'project_id'
            ELSE 'accepted'
       END AS outcome,
       count(*) AS row_count
FROM $keyed_rows
WHERE table_name NOT IN ('dim_account', 'dim_department', 'dim_region')
GROUP BY 1, 2
