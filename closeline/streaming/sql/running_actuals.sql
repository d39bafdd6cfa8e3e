SELECT month_start, account_id, department_id, region_id,
       count(*) AS entry_count, sum(amount) AS amount_usd, max(posted_at) AS last_posted_at
FROM $coded_entries
GROUP BY ALL
