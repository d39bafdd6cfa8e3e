SELECT project_id, customer_name, COLUMNS('.*_type'), revenue_to_date_usd, gross_margin_pct, realized_bill_rate_usd
FROM (FROM $project_margin WHERE revenue_to_date_usd >= 100_000)
ORDER BY gross_margin_pct NULLS FIRST, project_id
LIMIT 20
