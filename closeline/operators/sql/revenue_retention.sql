WITH balances AS (FROM $current_subscriptions),
pairs AS (
    SELECT (base.month_start + INTERVAL 12 MONTH)::DATE AS month_start, ifnull(segment, 'Unknown') AS segment,
           base.balance AS was, ifnull(later.balance, 0) AS now
    FROM balances AS base
    LEFT JOIN dim_customer USING (customer_id)
    LEFT JOIN balances AS later
        ON later.customer_id = base.customer_id AND later.month_start = base.month_start + INTERVAL 12 MONTH
    WHERE base.balance > 0
)
SELECT month_start, segment, count(*) AS base_customers, count(*) FILTER (now = 0) AS lost_customers,
       12 * sum(was) AS base_arr_usd, 12 * sum(now) AS current_arr_usd,
       round((sum(now) / sum(was))::DECIMAL(28, 12), 4) AS net_retention_pct,
       round((sum(least(was, now)) / sum(was))::DECIMAL(28, 12), 4) AS gross_retention_pct,
       round((lost_customers / base_customers)::DECIMAL(28, 12), 4) AS churn_pct
FROM pairs
WHERE month_start BETWEEN '2024-01-01' AND '2026-06-01'
GROUP BY 1, 2
