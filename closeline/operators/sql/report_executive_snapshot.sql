WITH periods AS (FROM $statements_by_period),
prior AS (FROM periods WHERE scenario = 'Actual' AND period_type = 'Year' AND period_start = '2025-01-01'),
half AS (FROM periods WHERE period_type = 'Half' AND period_start = '2026-01-01'),
whole AS (FROM periods WHERE period_type = 'Year' AND period_start = '2026-01-01'),
closing AS (FROM $monthly_operations WHERE month_start = '2026-06-01'),
metrics(metric, value) AS (
    SELECT 'prior_year_revenue', ifnull(max(total_revenue_usd), 0)::DECIMAL(22, 4) FROM prior
    UNION ALL SELECT 'prior_year_subscription_share',
        max(subscription_revenue_usd / nullif(total_revenue_usd, 0))::DECIMAL(28, 12)::DECIMAL(22, 4) FROM prior
    UNION ALL SELECT 'prior_year_services_share',
        max(services_revenue_usd / nullif(total_revenue_usd, 0))::DECIMAL(28, 12)::DECIMAL(22, 4) FROM prior
    UNION ALL SELECT 'ytd_revenue', ifnull(max(total_revenue_usd), 0)::DECIMAL(22, 4)
    FROM half WHERE scenario = 'Actual'
    UNION ALL SELECT 'ytd_revenue_vs_budget',
        ifnull(sum(total_revenue_usd * CASE scenario WHEN 'Actual' THEN 1 WHEN 'Budget' THEN -1 END), 0)::DECIMAL(22,
               4) FROM half
    UNION ALL SELECT 'ytd_adjusted_ebitda', ifnull(max(adjusted_ebitda_usd), 0)::DECIMAL(22, 4)
    FROM half WHERE scenario = 'Actual'
    UNION ALL SELECT 'ytd_adjusted_ebitda_margin', max(adjusted_ebitda_margin_pct) FROM half WHERE scenario = 'Actual'
    UNION ALL SELECT 'full_year_forecast_revenue', ifnull(max(total_revenue_usd), 0)::DECIMAL(22, 4)
    FROM whole WHERE scenario = 'Q2 Forecast'
    UNION ALL SELECT 'full_year_budget_revenue', ifnull(max(total_revenue_usd), 0)::DECIMAL(22, 4)
    FROM whole WHERE scenario = 'Budget'
    UNION ALL SELECT 'ending_arr', max(ending_arr_usd)::DECIMAL(22, 4)
    FROM $arr_bridge_monthly WHERE month_start = '2026-06-01'
    UNION ALL SELECT 'total_fte', max(total_fte)::DECIMAL(22, 4) FROM closing
    UNION ALL SELECT 'services_utilization', max(services_utilization_pct) FROM closing
)
SELECT metric, value::DECIMAL(22, 4) AS value FROM metrics
