-- Each source table with its key and its link columns.
FROM (VALUES
    ('dim_account', 'account_id', []),
    ('dim_department', 'department_id', []),
    ('dim_region', 'region_id', []),
    ('dim_customer', 'customer_id', ['region_id']),
    ('dim_project', 'project_id', ['region_id', 'customer_id']),
    ('fact_gl_actuals', 'entry_id', ['account_id', 'department_id', 'region_id', 'customer_id', 'project_id']),
    ('fact_plan', 'plan_version, scenario, month_start, account_id, department_id, region_id, business_line',
     ['account_id', 'department_id', 'region_id']),
    ('fact_subscription_mrr', 'customer_id, month_start', ['region_id', 'customer_id']),
    ('fact_headcount_monthly', 'employee_id, month_start', ['department_id', 'region_id']),
    ('fact_utilization_monthly', 'employee_id, month_start', ['region_id']),
    ('fact_project_financials', 'project_id, month_start', ['region_id', 'customer_id', 'project_id']),
    ('fact_invoice', 'invoice_id', ['customer_id', 'project_id'])
) AS declared(table_name, declared_primary_key, links)
