-- Both sides of the three sub-ledger tie-outs, row by row.
SELECT 'subscription' AS control, false AS in_ledger, month_start, customer_id AS item, recognized_revenue_usd AS amount
FROM fact_subscription_mrr
UNION ALL SELECT 'services', false, month_start, project_id, revenue_usd FROM fact_project_financials
UNION ALL SELECT 'labor', false, month_start, region_id, total_personnel_cost_usd
FROM fact_headcount_monthly WHERE department_id = 'D03'
UNION ALL
SELECT control, true, month_start,
       CASE control WHEN 'subscription' THEN customer_id WHEN 'services' THEN project_id ELSE region_id END, amount_usd
FROM fact_gl_actuals
JOIN (VALUES ('A4000', 'subscription'), ('A4010', 'services'), ('A4020', 'services'), ('A5020', 'labor'))
    AS tied(account_id, control) USING (account_id)
