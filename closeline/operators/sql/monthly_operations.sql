-- Staff and hours per month, from all rows.
SELECT month_start, round(sum(fte), 1) AS total_fte,
       round((sum(billable_hours) / nullif(sum(available_hours), 0))::DECIMAL(28, 12), 4) AS services_utilization_pct,
       sum(ifnull(billable_hours, 0)) / nullif(sum(available_hours), 0) AS utilization
FROM (FROM fact_headcount_monthly UNION ALL BY NAME FROM fact_utilization_monthly)
GROUP BY ALL
