-- The income statement per scenario for every month, quarter, half and year.
WITH placed AS (
    SELECT *, make_date(year(month_start), (month(month_start) - 1) // span * span + 1, 1) AS period_start
    FROM $coded_lines, (VALUES ('Month', 1), ('Quarter', 3), ('Half', 6), ('Year', 12)) AS kinds(period_type, span)
),
lines AS (
    SELECT scenario, period_type, period_start, count(DISTINCT month_start)::INT AS months_present,
           sum(amount * (pnl_line = 'Subscription Revenue')::INT) AS subscription_revenue_usd,
           sum(amount * (pnl_line = 'Professional Services Revenue')::INT) AS services_revenue_usd,
           sum(amount * (pnl_line = 'Cost of Subscription')::INT) AS cost_of_subscription_usd,
           sum(amount * (pnl_line = 'Cost of Services')::INT) AS cost_of_services_usd,
           sum(amount * (pnl_line = 'Sales & Marketing')::INT) AS sales_marketing_usd,
           sum(amount * (pnl_line = 'Research & Development')::INT) AS research_development_usd,
           sum(amount * (pnl_line = 'General & Administrative')::INT) AS general_administrative_usd,
           sum(amount * (pnl_line = 'Depreciation & Amortization')::INT) AS depreciation_amortization_usd
    FROM placed GROUP BY ALL
)
SELECT scenario, period_type, period_start, months_present, subscription_revenue_usd, services_revenue_usd,
       subscription_revenue_usd + services_revenue_usd AS total_revenue_usd,
       cost_of_subscription_usd, cost_of_services_usd,
       total_revenue_usd - cost_of_subscription_usd - cost_of_services_usd AS gross_profit_usd,
       round((gross_profit_usd / nullif(total_revenue_usd, 0))::DECIMAL(28, 12), 4) AS gross_margin_pct,
       sales_marketing_usd, research_development_usd, general_administrative_usd,
       gross_profit_usd - sales_marketing_usd - research_development_usd - general_administrative_usd
           AS adjusted_ebitda_usd,
       round((adjusted_ebitda_usd / nullif(total_revenue_usd, 0))::DECIMAL(28, 12), 4) AS adjusted_ebitda_margin_pct,
       depreciation_amortization_usd,
       adjusted_ebitda_usd - depreciation_amortization_usd AS operating_income_usd
FROM lines
