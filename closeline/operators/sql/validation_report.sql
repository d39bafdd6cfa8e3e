WITH residuals(identity, residual) AS (
    SELECT 'weights', sum(revenue_weight) - 1 FROM dim_region
    UNION ALL
    SELECT 'mrr',
           ending_mrr_usd - (opening_mrr_usd + new_mrr_usd + expansion_mrr_usd - contraction_mrr_usd - churn_mrr_usd)
    FROM fact_subscription_mrr
    UNION ALL
    SELECT 'invoice', invoice_amount_usd - amount_paid_usd - outstanding_usd FROM fact_invoice
    UNION ALL
    SELECT 'payroll',
           total_personnel_cost_usd - monthly_base_salary_usd - bonus_accrual_usd - benefits_usd - payroll_taxes_usd
    FROM fact_headcount_monthly
    UNION ALL
    SELECT 'hours', available_hours - billable_hours - internal_hours - bench_hours FROM fact_utilization_monthly
    UNION ALL
    SELECT 'profit', gross_profit_usd - (revenue_usd - direct_labor_cost_usd - subcontractor_cost_usd - travel_cost_usd)
    FROM fact_project_financials
),
-- The published name and the tolerance of each identity.
checks(identity, check_name, allowed) AS (VALUES
    ('weights', 'Region weights equal 1.0', 0.0001),
    ('mrr', 'MRR roll-forward', 0.011),
    ('invoice', 'invoice_outstanding_equation', 0.01),
    ('payroll', 'Headcount personnel-cost equation', 0.021),
    ('hours', 'Utilization hours equation', 0.11),
    ('profit', 'Project gross-profit equation', 0.021)
)
SELECT check_name,
       max(abs(residual))::DECIMAL(18, 4) AS max_difference,
       allowed::DECIMAL(18, 4) AS tolerance,
       if(count(residuals.identity) > 0, count(*) FILTER (abs(residual) > allowed), NULL) AS failing_rows
FROM checks LEFT JOIN residuals ON residuals.identity = checks.identity
GROUP BY check_name, allowed
