WITH lines AS (FROM $variance_ytd)
SELECT cost.pnl_line, cost.actual_ytd_usd, cost.budget_ytd_usd,
       round((cost.budget_ytd_usd * sum(earned.actual_ytd_usd) / nullif(sum(earned.budget_ytd_usd), 0))::DECIMAL(28,
              6), 2)
           AS flexed_budget_usd,
       cost.favorable_variance_usd,
       cost.budget_ytd_usd - flexed_budget_usd AS volume_variance_usd,
       cost.favorable_variance_usd - volume_variance_usd AS spending_variance_usd
FROM lines AS cost
JOIN lines AS earned ON earned.pnl_line = 'Subscription Revenue' AND cost.pnl_line <> 'Cost of Services'
                     OR earned.pnl_line = 'Professional Services Revenue' AND cost.pnl_line <> 'Cost of Subscription'
WHERE cost.pnl_line NOT LIKE '% Revenue'
GROUP BY 1, 2, 3, 5
