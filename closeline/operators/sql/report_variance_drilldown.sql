SELECT pnl_line, ifnull(business_line, 'ALL') AS business_line, ifnull(region_id, 'ALL') AS region_id,
       ifnull(department_id, 'ALL') AS department_id, ifnull(account_id, 'ALL') AS account_id,
       sum(actual) AS actual_ytd_usd, sum(budget) AS budget_ytd_usd, sum(favorable) AS favorable_variance_usd,
       round((sum(favorable) / nullif(sum(budget), 0))::DECIMAL(28, 12), 4) AS favorable_variance_pct
FROM $year_to_date_lines
GROUP BY pnl_line, CUBE (business_line, region_id, department_id, account_id)
