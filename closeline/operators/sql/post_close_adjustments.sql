SELECT month_start, pnl_line,
       sum(if(posted_at < closes, amount, 0)) AS first_close_usd,
       sum(if(posted_at >= closes, amount, 0)) AS late_usd,
       sum(amount) AS final_usd,
       count(*) FILTER (posted_at >= closes) AS late_entries,
       (max(posted_at::DATE - closes::DATE) FILTER (posted_at >= closes))::INT AS max_days_late
FROM (SELECT *, month_start + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closes FROM $coded_entries)
GROUP BY ALL
