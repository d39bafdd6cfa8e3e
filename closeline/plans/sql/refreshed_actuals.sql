SELECT month_start, pnl_line, sum(amount) AS amount_usd, count(*) AS row_count,
       count(DISTINCT refreshed)::INT AS refresh_count, max(refreshed) AS last_refresh_month
FROM (SELECT *, if(posted_at >= '2026-05-01', date_trunc('month', posted_at)::DATE, NULL) AS refreshed
    FROM $coded_actuals)
GROUP BY ALL
