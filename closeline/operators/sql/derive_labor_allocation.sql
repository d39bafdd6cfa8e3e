WITH payroll AS (
    SELECT month_start, region_id, ifnull(sum(total_personnel_cost_usd), 0) AS cost
    FROM fact_headcount_monthly WHERE department_id = 'D03' GROUP BY ALL
),
capacity AS (SELECT month_start, region_id, sum(available_hours) AS available
    FROM fact_utilization_monthly GROUP BY ALL),
worked AS (
    SELECT month_start, region_id, project_id, ifnull(sum(billable_hours), 0) AS billable_hours
    FROM fact_project_financials GROUP BY ALL
),
charges AS (
    SELECT worked.*,
           if(available > 0, round((billable_hours * ifnull(cost, 0) / available)::DECIMAL(28, 8), 2), 0)
               AS labor_cost_usd
    FROM worked LEFT JOIN payroll USING (month_start, region_id) LEFT JOIN capacity USING (month_start, region_id)
)
FROM (
    FROM charges
    UNION ALL SELECT month_start, region_id, 'UNALLOCATED', NULL, max(cost) - ifnull(sum(labor_cost_usd), 0)
    FROM payroll LEFT JOIN charges USING (month_start, region_id) GROUP BY 1, 2
)
SEMI JOIN dim_region USING (region_id)
