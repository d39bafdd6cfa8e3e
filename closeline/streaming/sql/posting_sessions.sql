WITH entries AS (
    SELECT ifnull(entry_type, 'Unknown') AS entry_type, ifnull(region_id, 'Unknown') AS region_id, month_start,
           posted_at, amount_usd
    FROM $ledger_entries
), pauses AS (
    SELECT *, posted_at >= lag(posted_at) OVER (PARTITION BY entry_type, region_id, month_start ORDER BY posted_at)
                  + INTERVAL 24 HOURS AS follows_pause
    FROM entries
), numbered AS (
    SELECT *,
           sum(if(follows_pause, 1, 0)) OVER (PARTITION BY entry_type, region_id, month_start ORDER BY posted_at) AS n
    FROM pauses
)
SELECT entry_type, region_id, month_start, min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at,
       count(*) AS entry_count, ifnull(sum(amount_usd), 0) AS amount_usd,
       first_posted_at >= month_start + INTERVAL 1 MONTH + INTERVAL 5 DAYS AS after_close
FROM numbered
GROUP BY entry_type, region_id, month_start, n
