WITH renewals AS (
    SELECT month_start, ifnull(segment, 'Unknown') AS segment, opening_mrr_usd, balance,
           round(opening_mrr_usd::DECIMAL(28, 2) * 0.03, 2) - ifnull(expansion_mrr_usd, 0) AS shortfall
    FROM $current_subscriptions JOIN dim_customer USING (customer_id)
    WHERE month(month_start) = renewal_month AND opening_mrr_usd > 0
)
SELECT month_start, segment, count(*) AS renewals_due, count(*) FILTER (balance = 0) AS renewals_lost,
       12 * sum(opening_mrr_usd) AS due_arr_usd, 12 * sum(if(balance = 0, opening_mrr_usd, 0)) AS lost_arr_usd,
       12 * sum(balance) AS renewed_arr_usd,
       12 * sum(if(balance > 0 AND shortfall > 0, shortfall, 0)) AS missed_uplift_arr_usd
FROM renewals
GROUP BY ALL
