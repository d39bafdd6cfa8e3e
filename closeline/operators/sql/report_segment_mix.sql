WITH sums AS (
    SELECT ifnull(segment, 'Unknown') AS segment, count(DISTINCT customer_id) AS customers,
           sum(revenue) AS revenue_ttm_usd, sum(closing_arr) AS ending_arr_usd
    FROM $trailing_revenue_rows LEFT JOIN dim_customer USING (customer_id) GROUP BY 1
)
SELECT segment, customers, revenue_ttm_usd,
       round((revenue_ttm_usd / nullif(sum(revenue_ttm_usd) OVER (), 0))::DECIMAL(28, 12), 4) AS revenue_share,
       ending_arr_usd, round((ending_arr_usd / nullif(sum(ending_arr_usd) OVER (), 0))::DECIMAL(28, 12), 4) AS arr_share
FROM sums
