SELECT 'Q2 Forecast' AS plan_version, month_start, account_id, department_id, region_id,
       ifnull(business_line, 'Unknown') AS business_line, if(scenario = 'Actual', 'Actual', 'Estimate') AS basis,
       round(sum(amount) * CASE max(pnl_line) FILTER (scenario = 'Budget')
           WHEN 'Subscription Revenue' THEN 0.955 WHEN 'Professional Services Revenue' THEN 0.920 ELSE 1.000
       END, 2) AS amount_usd
FROM $coded_lines
WHERE year(month_start) = 2026 AND scenario = if(month(month_start) <= 6, 'Actual', 'Budget')
GROUP BY 2, 3, 4, 5, 6, 7
