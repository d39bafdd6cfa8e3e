SELECT period_type, date_trunc(period_type, month_start)::DATE AS period_start,
       sum(if(pnl_line = 'Subscription Revenue', amount, 0)) AS subscription_revenue_usd,
       sum(if(pnl_line = 'Professional Services Revenue', amount, 0)) AS services_revenue_usd,
       sum(amount) AS total_revenue_usd,
       round((subscription_revenue_usd / nullif(total_revenue_usd, 0))::DECIMAL(28, 12), 4) AS subscription_share,
       round((services_revenue_usd / nullif(total_revenue_usd, 0))::DECIMAL(28, 12), 4) AS services_share
FROM $coded_actuals, (VALUES ('Month'), ('Year')) AS kinds(period_type)
WHERE statement_section = 'Revenue'
GROUP BY 1, 2
