WITH booked AS (FROM $current_subscriptions),
calendar AS (
    SELECT customer_id, unnest(generate_series(min(month_start), DATE '2026-06-01', INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM booked GROUP BY customer_id
),
balances AS (
    SELECT customer_id, month_start, loaded_at IS NOT NULL AS was_booked, ifnull(balance, 0) AS ending,
           coalesce(lag(ifnull(balance, 0)) OVER (PARTITION BY customer_id ORDER BY month_start),
                    if(opening_mrr_usd > 0, opening_mrr_usd, 0)) AS opening,
           if(was_booked, list_value(*COLUMNS('.*_mrr_usd')), [0, 0, 0, 0, 0, 0]) AS stored
    FROM calendar LEFT JOIN booked USING (customer_id, month_start)
),
derived AS (
    SELECT customer_id, month_start, opening AS opening_mrr_usd,
           if(ending > opening AND opening = 0, ending, 0) AS new_mrr_usd,
           if(ending > opening AND opening <> 0, ending - opening, 0) AS expansion_mrr_usd,
           if(ending < opening AND ending <> 0, opening - ending, 0) AS contraction_mrr_usd,
           if(ending < opening AND ending = 0, opening, 0) AS churn_mrr_usd,
           ending AS ending_mrr_usd, was_booked, stored
    FROM balances
)
SELECT * EXCLUDE (stored) FROM derived WHERE list_value(*COLUMNS('.*_mrr_usd')) IS DISTINCT FROM stored
