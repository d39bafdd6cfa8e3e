WITH months AS (
    SELECT month_start, subscription_revenue_usd,
           gross_profit_usd / nullif(total_revenue_usd, 0) AS margin,
           subscription_revenue_usd / nullif(total_revenue_usd, 0) AS share_a,
           services_revenue_usd / nullif(total_revenue_usd, 0) AS share_b,
           1 - cost_of_subscription_usd / nullif(subscription_revenue_usd, 0) AS margin_a,
           1 - cost_of_services_usd / nullif(services_revenue_usd, 0) AS margin_b
    FROM $monthly_pnl WHERE scenario = 'Actual'
),
hosting AS (SELECT month_start, sum(if(account_id = 'A5110', amount, 0)) AS cost FROM $coded_actuals GROUP BY ALL)
SELECT this.month_start, this.margin AS gross_margin, this.margin - prior.margin AS margin_change,
       (this.share_a - prior.share_a) * prior.margin_a + (this.share_b - prior.share_b) * prior.margin_b AS mix_effect,
       this.share_a * (this.margin_a - prior.margin_a) + this.share_b * (this.margin_b - prior.margin_b) AS rate_effect,
       cost / nullif(this.subscription_revenue_usd, 0) AS hosting_per_dollar, utilization
FROM months AS this
JOIN hosting USING (month_start)
LEFT JOIN $monthly_operations USING (month_start)
LEFT JOIN months AS prior ON prior.month_start + INTERVAL 1 MONTH = this.month_start
