WITH months AS (
    SELECT project_id, month_start, ifnull(sum(billable_hours), 0) AS billable_hours,
           ifnull(sum(revenue_usd), 0) AS booked_revenue_usd
    FROM fact_project_financials GROUP BY ALL
),
progress AS (SELECT *, sum(billable_hours) OVER (PARTITION BY project_id ORDER BY month_start) AS to_date_hours
    FROM months),
earned AS (
    SELECT *, CASE
        WHEN contract_type = 'Time and Materials' THEN round(to_date_hours * blended_bill_rate_usd, 2)
        WHEN contract_type = 'Fixed Price' AND planned_hours > 0
            THEN round((contract_value_usd * least(1, to_date_hours / planned_hours))::DECIMAL(28, 8), 2)
    END AS earned_to_date_usd
    FROM progress JOIN dim_project USING (project_id)
)
SELECT project_id, month_start, billable_hours, to_date_hours, earned_to_date_usd,
       earned_to_date_usd - lag(earned_to_date_usd, 1, 0) OVER (PARTITION BY project_id ORDER BY month_start)
           AS earned_revenue_usd,
       booked_revenue_usd
FROM earned
