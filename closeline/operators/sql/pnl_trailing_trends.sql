WITH posted AS (
    SELECT account_id, department_id, region_id, month_start AS posted_month, sum(amount) AS amount
    FROM $coded_actuals WHERE month_start <= '2026-06-01' GROUP BY ALL
),
calendar AS (
    SELECT account_id, department_id, region_id,
           unnest(generate_series(min(posted_month), DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM posted GROUP BY 1, 2, 3
),
paired AS (
    SELECT *, datediff('month', posted_month, month_start) AS back
    FROM calendar JOIN posted USING (account_id, department_id, region_id)
    WHERE back >= 0
)
SELECT account_id, department_id, region_id, month_start,
       sum(if(back = 0, amount, 0)) AS amount_usd,
       sum(if(back < month(month_start), amount, 0)) AS ytd_usd,
       sum(if(back < 12, amount, 0)) AS ttm_usd,
       if(max(back) >= 12, sum(if(back = 12, amount, 0)), NULL) AS prior_year_usd,
       round(((amount_usd - prior_year_usd) / nullif(abs(prior_year_usd), 0))::DECIMAL(28, 12), 4) AS growth_pct
FROM paired
GROUP BY 1, 2, 3, 4
