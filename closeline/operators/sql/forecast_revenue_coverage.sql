WITH months AS (
    SELECT day::DATE AS month_start
    FROM generate_series(DATE '2026-07-01', DATE '2026-12-01', INTERVAL 1 MONTH) AS days(day)
), subscribers AS (
    SELECT june.region_id, ending_mrr_usd AS mrr, if(renewal_month BETWEEN 7 AND 12, renewal_month, 13) AS renews_in,
           round(ending_mrr_usd::DECIMAL(28, 2) * 1.03
               * CASE segment WHEN 'Enterprise' THEN 0.982 WHEN 'Mid-Market' THEN 0.96 ELSE 0.93 END, 2) AS renewed
    FROM $current_subscriptions AS june JOIN dim_customer USING (customer_id)
    WHERE month_start = '2026-06-01' AND ending_mrr_usd > 0
), running_projects AS (
    SELECT region_id, greatest(start_month, DATE '2026-07-01') AS first_month,
           contract_value_usd - (SELECT ifnull(sum(revenue_usd), 0) FROM fact_project_financials AS booked
                                 WHERE booked.project_id = dim_project.project_id) AS backlog,
           round((contract_value_usd / (date_diff('month', start_month, planned_end_month) + 1))::DECIMAL(28, 7), 2)
               AS pace
    FROM dim_project
    WHERE status = 'In Progress' AND planned_end_month >= start_month
), amounts(month_start, region_id, pnl_line, committed, renewal, forecast) AS (
    SELECT month_start, region_id, 'Subscription Revenue',
           if(month(month_start) < renews_in, mrr, 0), if(month(month_start) < renews_in, 0, renewed), 0
    FROM subscribers, months
    UNION ALL
    SELECT month_start, region_id, 'Professional Services Revenue',
           greatest(least(pace, backlog - pace * date_diff('month', first_month, month_start)), 0), 0, 0
    FROM running_projects JOIN months ON month_start >= first_month
    WHERE pace > 0 AND backlog > 0
    UNION ALL
    SELECT month_start, region_id, pnl_line, 0, 0, amount_usd FROM $scenario_pnl_detail WHERE scenario = 'Q2 Forecast'
), cells AS (
    SELECT month_start, region_id, unnest(['Subscription Revenue', 'Professional Services Revenue']) AS pnl_line
    FROM months, dim_region
)
SELECT month_start, region_id, pnl_line,
       ifnull(sum(committed), 0) AS committed_usd, ifnull(sum(renewal), 0) AS renewal_usd,
       ifnull(sum(forecast), 0) AS forecast_usd, forecast_usd - committed_usd - renewal_usd AS uncovered_usd
FROM cells LEFT JOIN amounts USING (month_start, region_id, pnl_line)
GROUP BY 1, 2, 3
