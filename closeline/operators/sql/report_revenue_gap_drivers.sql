WITH revenue AS (
    SELECT *, unnest(['segment', 'customer', 'project']) AS dimension,
           unnest([segment, customer_id, project_id]) AS label
    FROM $coded_actuals LEFT JOIN (SELECT customer_id, segment FROM dim_customer) USING (customer_id)
    WHERE year(month_start) IN (2025, 2026) AND month(month_start) <= 6 AND statement_section = 'Revenue'
)
SELECT dimension, ifnull(label, 'Unknown') AS member,
       if(pnl_line = 'Subscription Revenue', 'recurring', 'services') AS stream,
       sum(if(year(month_start) = 2026, amount, 0)) AS current_usd,
       sum(if(year(month_start) = 2025, amount, 0)) AS prior_usd,
       current_usd - prior_usd AS change_usd
FROM revenue
GROUP BY 1, 2, 3
