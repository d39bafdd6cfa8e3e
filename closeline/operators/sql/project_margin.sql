SELECT project_id, customer_name, segment, region_name, project_type, contract_type, start_month, planned_end_month,
       status,
       revenue_usd AS revenue_to_date_usd, COLUMNS('.*_cost_usd'), gross_profit_usd,
       round((gross_profit_usd / nullif(revenue_usd, 0))::DECIMAL(28, 12), 4) AS gross_margin_pct,
       round((revenue_usd / nullif(billable_hours, 0))::DECIMAL(28, 9), 2) AS realized_bill_rate_usd
FROM $project_totals
JOIN dim_project USING (project_id)
JOIN dim_region USING (region_id)
JOIN dim_customer USING (customer_id)
