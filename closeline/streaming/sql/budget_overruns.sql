WITH spent AS (
    SELECT month_start, account_id, department_id, region_id, budget_owner, sum(amount) AS actual_usd
    FROM $coded_entries WHERE year(month_start) = 2026 AND statement_section <> 'Revenue' GROUP BY ALL
),
planned AS (
    SELECT month_start, account_id, department_id, region_id, sum(amount_usd) AS allowed
    FROM fact_plan WHERE scenario = 'Budget' GROUP BY ALL
)
SELECT spent.*, ifnull(allowed, 0) AS budget_usd, actual_usd - budget_usd AS overrun_usd
FROM spent NATURAL LEFT JOIN planned
WHERE overrun_usd > 0
