-- The actual and budget lines that the year-to-date variance compares.
SELECT pnl_line, ifnull(business_line, 'Unknown') AS business_line, region_id, department_id, account_id, month_start,
       if(scenario = 'Actual', amount, 0) AS actual, if(scenario = 'Budget', amount, 0) AS budget,
       if(scenario = 'Actual', profit, -profit) AS favorable
FROM $coded_lines
WHERE scenario IN ('Actual', 'Budget') AND year(month_start) = 2026 AND month(month_start) <= 6
  AND statement_section <> 'D&A'
