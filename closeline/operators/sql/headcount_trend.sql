SELECT month_start, sum(fte) AS total_fte,
       ifnull(sum(fte) FILTER (in_services), 0) AS services_fte,
       ifnull(sum(personnel_cost_usd) FILTER (in_services), 0) AS services_personnel_cost_usd,
       max(services_utilization_pct) AS services_utilization_pct
FROM (SELECT *, department_name = 'Professional Services' AS in_services FROM $headcount_utilization)
WHERE year(month_start) >= 2025
GROUP BY 1 ORDER BY 1
