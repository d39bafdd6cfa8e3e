WITH sources(source_name, months) AS (
    SELECT 'fact_gl_actuals', list(month_start) FROM fact_gl_actuals
    UNION ALL SELECT 'fact_budget', list(month_start) FROM fact_plan WHERE scenario = 'Budget'
    UNION ALL SELECT 'fact_forecast', list(month_start) FROM fact_plan WHERE scenario = 'Q2 Forecast'
    UNION ALL SELECT 'fact_subscription_mrr', list(month_start) FROM fact_subscription_mrr
    UNION ALL SELECT 'fact_headcount_monthly', list(month_start) FROM fact_headcount_monthly
    UNION ALL SELECT 'fact_utilization_monthly', list(month_start) FROM fact_utilization_monthly
    UNION ALL SELECT 'fact_project_financials', list(month_start) FROM fact_project_financials
    UNION ALL SELECT 'fact_invoice', list(date_trunc('month', issue_date)::DATE) FROM fact_invoice
)
SELECT source_name, list_min(months) AS first_month, list_max(months) AS last_month,
       ifnull(list_unique(months), 0)::INT AS months_present,
       ifnull(datediff('month', first_month, last_month) + 1 - months_present, 0)::INT AS months_missing,
       ifnull(len(months) - list_count(months), 0) AS undated_rows
FROM sources
