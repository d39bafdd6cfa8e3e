WITH revenue AS (
    SELECT scenario, region_id, customer_id, year(month_start) AS year, ifnull(amount_usd, 0) AS amount,
           if(pnl_line = 'Subscription Revenue', 'recurring', 'services') AS stream
    FROM $scenario_pnl_detail
    WHERE year(month_start) IN (2025, 2026) AND month(month_start) <= 6 AND statement_section = 'Revenue'
), actuals AS (
    SELECT region_id, ifnull(segment, 'Unknown') AS segment, stream,
           sum(if(year = 2026, amount, 0)) AS current_usd, sum(if(year = 2025, amount, 0)) AS prior_usd
    FROM revenue LEFT JOIN (SELECT customer_id, segment FROM dim_customer) USING (customer_id)
    WHERE scenario = 'Actual'
    GROUP BY 1, 2, 3
), budgets AS (
    SELECT region_id, stream, sum(amount) AS budget FROM revenue WHERE scenario = 'Budget' AND year = 2026 GROUP BY ALL
)
SELECT region_id, segment, stream, current_usd, prior_usd, current_usd - prior_usd AS change_usd,
       round((ifnull(budget, 0) * prior_usd / nullif(sum(prior_usd) OVER (PARTITION BY region_id, stream), 0))
           ::DECIMAL(28, 7), 2) AS implied_budget_usd,
       current_usd - implied_budget_usd AS gap_usd
FROM actuals LEFT JOIN budgets USING (region_id, stream)
