SELECT metric,
       sum(if(scenario = 'Q2 Forecast' AND month(month_start) <= 6, profit, 0)) AS closed_usd,
       sum(if(scenario = 'Q2 Forecast' AND month(month_start) > 6, profit, 0)) AS remaining_usd,
       sum(if(scenario = 'Q2 Forecast', profit, 0)) AS forecast_usd,
       sum(if(scenario = 'Budget', profit, 0)) AS budget_usd,
       forecast_usd - budget_usd AS variance_usd
FROM (VALUES
    ('revenue', 'Revenue'),
    ('adjusted_ebitda', 'Revenue'), ('adjusted_ebitda', 'Cost of Revenue'), ('adjusted_ebitda', 'Operating Expense')
) AS metrics(metric, statement_section)
LEFT JOIN (FROM $coded_lines WHERE year(month_start) = 2026) USING (statement_section)
GROUP BY metric
