WITH balances AS (FROM $current_subscriptions WHERE balance > 0),
lives AS (
    SELECT customer_id, min(month_start) AS cohort_month,
           unnest(generate_series(min(month_start), DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM balances GROUP BY customer_id
),
ages AS (
    SELECT cohort_month, datediff('month', cohort_month, month_start)::INT AS months_since,
           count(*) AS cohort_customers,
           count(balance) AS active_customers, 12 * ifnull(sum(balance), 0) AS arr_usd
    FROM lives LEFT JOIN balances USING (customer_id, month_start)
    GROUP BY ALL
)
SELECT *, round((active_customers / cohort_customers)::DECIMAL(28, 12), 4) AS customer_retention_pct,
       round((arr_usd / arg_min(arr_usd, months_since) OVER (PARTITION BY cohort_month))::DECIMAL(28, 12), 4)
           AS arr_retention_pct
FROM ages
