-- Hours join the services department's staff rows, so one grouping gives both.
SELECT month_start, department_name, function_group, region_name,
       round(sum(fte), 1) AS fte, sum(total_personnel_cost_usd) AS personnel_cost_usd,
       round((sum(billable_hours) / nullif(sum(available_hours), 0))::DECIMAL(28, 12), 4) AS services_utilization_pct
FROM (
    SELECT *, true AS is_staff FROM fact_headcount_monthly
    UNION ALL BY NAME SELECT *, 'D03' AS department_id FROM fact_utilization_monthly
)
JOIN dim_department USING (department_id)
JOIN dim_region USING (region_id)
GROUP BY ALL
HAVING bool_or(is_staff)
