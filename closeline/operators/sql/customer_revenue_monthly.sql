-- Gathers each customer month's regions, subscription rows and services totals, and lists every combination.
WITH sides AS (
    SELECT month_start, customer_id, region_id,
           {'revenue': ifnull(recognized_revenue_usd, 0), 'arr': 12 * ifnull(ending_mrr_usd, 0)} AS subscription
    FROM fact_subscription_mrr
    UNION ALL BY NAME
    SELECT month_start, customer_id, region_id, ifnull(sum(revenue_usd), 0) AS work
    FROM fact_project_financials GROUP BY ALL
),
gathered AS (
    SELECT month_start, customer_id, list(DISTINCT region_id) AS regions,
           ifnull(list(subscription) FILTER (subscription IS NOT NULL), [{'revenue': 0, 'arr': 0}]) AS subscriptions,
           ifnull(list(work) FILTER (work IS NOT NULL), [0]) AS totals
    FROM sides GROUP BY ALL
),
combined AS (
    SELECT *, unnest(regions) AS region_id
    FROM (SELECT *, unnest(subscriptions) AS line FROM (SELECT *, unnest(totals) AS work FROM gathered))
)
SELECT month_start, customer_id, customer_name, segment, industry, region_name,
       line.revenue AS subscription_revenue_usd, work AS services_revenue_usd, line.revenue + work AS total_revenue_usd,
       line.arr AS ending_arr_usd
FROM combined JOIN dim_region USING (region_id) JOIN dim_customer USING (customer_id)
