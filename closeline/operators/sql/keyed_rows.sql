-- Every source row with its table, its key as text, and its links.
SELECT 'dim_account' AS table_name, account_id AS row_key FROM dim_account
UNION ALL BY NAME SELECT 'dim_department' AS table_name, department_id AS row_key FROM dim_department
UNION ALL BY NAME SELECT 'dim_region' AS table_name, region_id AS row_key FROM dim_region
UNION ALL BY NAME SELECT 'dim_customer' AS table_name, customer_id AS row_key, region_id FROM dim_customer
UNION ALL BY NAME SELECT 'dim_project' AS table_name, project_id AS row_key, region_id, customer_id FROM dim_project
UNION ALL BY NAME
SELECT 'fact_gl_actuals' AS table_name, entry_id::VARCHAR AS row_key,
       account_id, department_id, region_id, customer_id, project_id
FROM fact_gl_actuals
UNION ALL BY NAME
SELECT 'fact_plan' AS table_name, account_id, department_id, region_id,
       concat_ws('|', plan_version, scenario, month_start, ifnull(account_id, '<null>'),
              ifnull(department_id, '<null>'),
                 ifnull(region_id, '<null>'), ifnull(business_line, '<null>')) AS row_key
FROM fact_plan
UNION ALL BY NAME
SELECT 'fact_subscription_mrr' AS table_name, ifnull(customer_id, '<null>') || '|' || month_start AS row_key,
       region_id, customer_id
FROM fact_subscription_mrr
UNION ALL BY NAME
SELECT 'fact_headcount_monthly' AS table_name, employee_id || '|' || month_start AS row_key, department_id, region_id
FROM fact_headcount_monthly
UNION ALL BY NAME
SELECT 'fact_utilization_monthly' AS table_name, employee_id || '|' || month_start AS row_key, region_id
FROM fact_utilization_monthly
UNION ALL BY NAME
SELECT 'fact_project_financials' AS table_name, project_id || '|' || month_start AS row_key,
       region_id, customer_id, project_id
FROM fact_project_financials
UNION ALL BY NAME SELECT 'fact_invoice' AS table_name, invoice_id AS row_key, customer_id, project_id FROM fact_invoice
