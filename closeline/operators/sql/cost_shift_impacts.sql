WITH levels AS MATERIALIZED $cost_change_points, steps AS (
    SELECT *, last_month = max(last_month) OVER (PARTITION BY metric, region_id) AS is_current
    FROM levels
    QUALIFY level_change <> 0
), billed AS (
    SELECT area, month_start, sum(revenue_usd) AS revenue, sum(billable_hours) AS hours
    FROM fact_project_financials JOIN dim_region USING (region_id), unnest([region_id, 'ALL']) AS areas(area)
    GROUP BY ALL
), measured AS (
    SELECT steps.*, regions_shifted, round(level_change::DECIMAL(19, 6) * volume::DECIMAL(18, 2), 2) AS excess,
           billed_usd, billed_hours
    FROM steps, LATERAL (
        SELECT count(DISTINCT other.region_id)::INTEGER AS regions_shifted
        FROM steps AS other
        WHERE other.metric = steps.metric AND other.region_id <> 'ALL'
          AND sign(other.level_change) = sign(steps.level_change)
          AND abs(date_diff('month', other.first_month, steps.first_month)) <= 1
    ), LATERAL (
        SELECT sum(whole) AS volume, ifnull(sum(revenue), 0) AS billed_usd, sum(hours) AS billed_hours
        FROM $monthly_cost_fractions AS months LEFT JOIN billed USING (area, month_start)
        WHERE months.metric = steps.metric AND area = steps.region_id AND whole > 0
          AND month_start BETWEEN first_month AND last_month
    )
)
SELECT * EXCLUDE (excess, billed_usd, billed_hours),
       if(metric = 'utilization', round((excess * billed_usd / nullif(billed_hours, 0))::DECIMAL(28, 6), 2), -excess)
           AS favorable_impact_usd,
       round((favorable_impact_usd * 12 / months)::DECIMAL(28, 6), 2) AS annual_impact_usd
FROM measured
