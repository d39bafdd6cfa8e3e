SELECT 'FY2026 Budget' AS plan_version, (month_start + INTERVAL 1 YEAR)::DATE AS month_start,
       account_id, department_id, region_id, ifnull(business_line, 'Unknown') AS business_line,
       sum(amount) AS prior_year_usd,
       round(sum(amount) * CASE max(pnl_line)
           WHEN 'Subscription Revenue' THEN 1.18 WHEN 'Professional Services Revenue' THEN 1.14 ELSE 1.10
       END, 2) AS amount_usd
FROM $coded_actuals
WHERE year(month_start) = 2025
GROUP BY 2, 3, 4, 5, 6
