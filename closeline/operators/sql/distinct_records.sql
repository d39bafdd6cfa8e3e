-- Each different row of each source table, as JSON.
SELECT 'dim_account' AS table_name, to_json(dim_account) AS record FROM dim_account
UNION SELECT 'dim_department', to_json(dim_department) FROM dim_department
UNION SELECT 'dim_region', to_json(dim_region) FROM dim_region
UNION SELECT 'dim_customer', to_json(dim_customer) FROM dim_customer
UNION SELECT 'dim_project', to_json(dim_project) FROM dim_project
UNION SELECT 'fact_gl_actuals', to_json(fact_gl_actuals) FROM fact_gl_actuals
UNION SELECT 'fact_plan', to_json(fact_plan) FROM fact_plan
UNION SELECT 'fact_subscription_mrr', to_json(fact_subscription_mrr) FROM fact_subscription_mrr
UNION SELECT 'fact_headcount_monthly', to_json(fact_headcount_monthly) FROM fact_headcount_monthly
UNION SELECT 'fact_utilization_monthly', to_json(fact_utilization_monthly) FROM fact_utilization_monthly
UNION SELECT 'fact_project_financials', to_json(fact_project_financials) FROM fact_project_financials
UNION SELECT 'fact_invoice', to_json(fact_invoice) FROM fact_invoice
