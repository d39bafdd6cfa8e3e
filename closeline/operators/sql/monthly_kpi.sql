SELECT month_start, total_revenue_usd, gross_margin_pct, adjusted_ebitda_usd, adjusted_ebitda_margin_pct,
       ending_arr_usd, active_customers, total_fte, services_utilization_pct
FROM (FROM $monthly_pnl WHERE scenario = 'Actual')
JOIN $arr_bridge_monthly USING (month_start)
LEFT JOIN $monthly_operations USING (month_start)
