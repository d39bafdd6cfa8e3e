SELECT *, round((open_ar_usd * days / nullif(revenue_usd, 0))::DECIMAL(28, 9), 1) AS dso
FROM (SELECT ifnull(sum(outstanding_usd), 0) AS open_ar_usd FROM $open_invoice_rows),
     (SELECT ifnull(sum(amount), 0) AS revenue_usd, 91 AS days FROM $coded_actuals
      WHERE statement_section = 'Revenue' AND year(month_start) = 2026 AND quarter(month_start) = 2)
