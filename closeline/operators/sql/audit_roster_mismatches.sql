WITH paid AS (
    SELECT employee_id, month_start, 'D03' IN list(ifnull(department_id, '')) AS in_services,
           sum(total_personnel_cost_usd) FILTER (department_id = 'D03') AS cost
    FROM fact_headcount_monthly GROUP BY ALL
),
timed AS (
    SELECT employee_id, month_start, ifnull(sum(available_hours), 0) AS recorded
    FROM fact_utilization_monthly GROUP BY ALL
)
SELECT employee_id, month_start,
       CASE in_services WHEN true THEN 'services_staff_without_hours' WHEN false THEN 'hours_outside_services'
            ELSE 'hours_without_payroll' END AS finding,
       ifnull(recorded, 0) AS available_hours, ifnull(cost, 0) AS services_cost_usd
FROM paid FULL JOIN timed USING (employee_id, month_start)
WHERE ifnull(in_services, false) <> (recorded IS NOT NULL)
