SELECT department_id, region_id,
       ifnull(sum(fte) FILTER (year(month_start) = 2025), 0) AS prior_fte_months,
       ifnull(sum(fte) FILTER (year(month_start) = 2026), 0) AS current_fte_months,
       ifnull(sum(total_personnel_cost_usd) FILTER (year(month_start) = 2025), 0) AS prior_cost_usd,
       ifnull(sum(total_personnel_cost_usd) FILTER (year(month_start) = 2026), 0) AS current_cost_usd,
       if(prior_fte_months = 0, current_cost_usd - prior_cost_usd,
          round(((current_fte_months - prior_fte_months) * prior_cost_usd / prior_fte_months)::DECIMAL(28, 7), 2))
           AS volume_effect_usd,
       current_cost_usd - prior_cost_usd - volume_effect_usd AS rate_effect_usd
FROM fact_headcount_monthly JOIN dim_department USING (department_id) JOIN dim_region USING (region_id)
WHERE year(month_start) IN (2025, 2026) AND month(month_start) <= 6
GROUP BY 1, 2
