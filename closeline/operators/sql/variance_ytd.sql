SELECT pnl_line, sum(actual) AS actual_ytd_usd, sum(budget) AS budget_ytd_usd, sum(favorable) AS favorable_variance_usd,
       round((sum(favorable) / nullif(sum(budget), 0))::DECIMAL(28, 12), 4) AS favorable_variance_pct
FROM (
    SELECT pnl_line, actual, budget, favorable FROM $year_to_date_lines
    UNION ALL SELECT pnl_line, 0, 0, 0 FROM dim_account WHERE statement_section <> 'D&A'
)
GROUP BY ALL
