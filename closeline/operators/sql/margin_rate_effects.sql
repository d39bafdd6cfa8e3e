WITH accounts AS (
    SELECT month_start, sum(if(account_id = 'A5020', amount, 0)) AS payroll FROM $coded_actuals GROUP BY ALL
), months AS (
    SELECT month_start, rate_effect, hosting_per_dollar, utilization,
           payroll / nullif(services_revenue_usd, 0) AS payroll_per_dollar,
           subscription_revenue_usd / nullif(total_revenue_usd, 0) AS subscription_share,
           services_revenue_usd / nullif(total_revenue_usd, 0) AS services_share,
           1 - cost_of_subscription_usd / nullif(subscription_revenue_usd, 0) AS subscription_margin,
           1 - cost_of_services_usd / nullif(services_revenue_usd, 0) AS services_margin
    FROM $monthly_pnl JOIN $report_margin_drivers USING (month_start) JOIN accounts USING (month_start)
    WHERE scenario = 'Actual'
)
SELECT this.month_start, this.rate_effect,
       this.subscription_share * (prior.hosting_per_dollar - this.hosting_per_dollar) AS hosting_effect,
       this.services_share * prior.payroll_per_dollar * (1 - prior.utilization / nullif(this.utilization, 0))
           AS utilization_effect,
       this.subscription_share * (this.subscription_margin - prior.subscription_margin) - hosting_effect
           AS other_subscription_effect,
       this.services_share * (this.services_margin - prior.services_margin) - ifnull(utilization_effect, 0)
           AS other_services_effect
FROM months AS this LEFT JOIN months AS prior ON prior.month_start + INTERVAL 1 MONTH = this.month_start
