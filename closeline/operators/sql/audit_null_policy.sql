WITH churned AS (
    SELECT customer_id FROM fact_subscription_mrr
    QUALIFY month_start = max(month_start) OVER (PARTITION BY customer_id) AND churn_mrr_usd > 0
),
nulls(table_name, column_name, expected, every) AS (
    SELECT 'dim_customer', 'churn_month',
           count(*) FILTER (NOT EXISTS (FROM churned WHERE churned.customer_id = dim_customer.customer_id)), count(*)
    FROM dim_customer WHERE churn_month IS NULL
    UNION ALL SELECT 'fact_invoice', 'paid_date', count(*) FILTER (outstanding_usd > 0), count(*)
    FROM fact_invoice WHERE paid_date IS NULL
    UNION ALL SELECT 'fact_invoice', 'days_to_pay', count(*) FILTER (outstanding_usd > 0), count(*)
    FROM fact_invoice WHERE days_to_pay IS NULL
    UNION ALL SELECT 'fact_invoice', 'project_id', count(*) FILTER (invoice_type = 'Subscription'), count(*)
    FROM fact_invoice WHERE project_id IS NULL
    UNION ALL SELECT 'fact_gl_actuals', 'customer_id',
                     count(*) FILTER (entry_type IN ('Payroll', 'Vendor', 'Depreciation', 'Correction')), count(*)
    FROM fact_gl_actuals WHERE customer_id IS NULL
    UNION ALL SELECT 'fact_gl_actuals', 'project_id', count(*) FILTER (entry_type <> 'Project'), count(*)
    FROM fact_gl_actuals WHERE project_id IS NULL
)
SELECT table_name, column_name, expected AS expected_nulls, every - expected AS unexpected_nulls FROM nulls
