WITH differences(control, difference) AS (
    SELECT control, sum(amount) FILTER (NOT in_ledger) - sum(amount) FILTER (in_ledger) FROM $tie_out_lines GROUP BY ALL
    UNION ALL SELECT scenario, count(DISTINCT month_start) - 12
    FROM (VALUES ('Budget'), ('Q2 Forecast')) AS plans(scenario) LEFT JOIN fact_plan USING (scenario) GROUP BY ALL
    UNION ALL SELECT 'invoices', sum(invoice_amount_usd - amount_paid_usd - outstanding_usd) FROM fact_invoice
    UNION ALL SELECT 'mrr', count(*) FILTER (ending_mrr_usd < 0) FROM fact_subscription_mrr
    UNION ALL SELECT 'hours',
    count(*) FILTER (utilization_rate < 0 OR utilization_rate > 1 OR billable_hours > available_hours)
    FROM fact_utilization_monthly
    UNION ALL SELECT 'links', count(*) FROM $audit_fk_violations
),
-- The published number, name, tolerance and fix location of each control.
labels(control, check_order, check_name, tolerance, fix_location) AS (VALUES
    ('subscription', 1, 'Subscription revenue ties to GL', 0.05, 'fact_subscription_mrr vs A4000'),
    ('services', 2, 'Services revenue ties to GL', 0.05, 'fact_project_financials vs A4010/A4020'),
    ('labor', 3, 'Services labor ties to payroll', 0.05, 'fact_headcount_monthly vs A5020'),
    ('Budget', 4, 'Budget has twelve months', 0, 'fact_budget'),
    ('Q2 Forecast', 5, 'Forecast has twelve months', 0, 'fact_forecast'),
    ('invoices', 6, 'Invoices reconcile', 0.05, 'fact_invoice'),
    ('mrr', 7, 'No negative MRR', 0, 'fact_subscription_mrr'),
    ('hours', 8, 'No impossible utilization', 0, 'fact_utilization_monthly'),
    ('links', 9, 'Foreign key integrity', 0, 'database schema')
)
SELECT check_order, check_name, difference::DECIMAL(18, 2) AS difference, tolerance::DECIMAL(18, 2) AS tolerance,
       if(abs(difference) <= tolerance, 'PASS', 'FAIL') AS status, fix_location
FROM labels LEFT JOIN differences USING (control)
ORDER BY 1
