SELECT month_start, pnl_line, sum(if(scenario = 'Q2 Forecast', amount, 0)) AS forecast_usd,
       sum(if(scenario = 'Actual', amount, 0)) AS actual_usd, forecast_usd - actual_usd AS difference_usd
FROM $coded_lines
WHERE scenario <> 'Budget' AND year(month_start) = 2026 AND month(month_start) <= 6
GROUP BY 1, 2
