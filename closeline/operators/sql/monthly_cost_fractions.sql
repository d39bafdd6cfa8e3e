WITH entries AS (
    SELECT *, unnest([region_id, 'ALL']) AS area FROM $coded_entries
)
SELECT cost.account_id AS metric, area, month_start,
       sum(if(entries.account_id = cost.account_id, amount, 0)) AS part,
       sum(if(if(cost.pnl_line = 'Cost of Subscription', entries.pnl_line = 'Subscription Revenue',
                 statement_section = 'Revenue'), amount, 0)) AS whole
FROM (SELECT DISTINCT area, account_id, pnl_line FROM entries WHERE statement_section <> 'Revenue') AS cost
JOIN entries USING (area)
GROUP BY 1, 2, 3
UNION ALL
SELECT 'utilization', area, month_start, sum(ifnull(billable_hours, 0)), sum(available_hours)
FROM (SELECT *, unnest([region_id, 'ALL']) AS area FROM fact_utilization_monthly JOIN dim_region USING (region_id))
GROUP BY 2, 3
