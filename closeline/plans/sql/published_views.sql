SELECT * REPLACE (ifnull(control_total, 0) AS control_total)
FROM (
    SELECT 'v_scenario_pnl_detail', 17, count(*), sum(amount_usd) FROM $scenario_pnl_detail
    UNION ALL SELECT 'v_monthly_pnl', 16, count(*), sum(operating_income_usd) FROM $monthly_pnl
    UNION ALL SELECT 'v_arr_bridge_monthly', 8, count(*), sum(ending_arr_usd) FROM $arr_bridge_monthly
    UNION ALL SELECT 'v_monthly_kpi', 9, count(*), sum(total_revenue_usd) FROM $monthly_kpi
    UNION ALL SELECT 'v_customer_revenue_monthly', 10, count(*), sum(total_revenue_usd) FROM $customer_revenue_monthly
    UNION ALL SELECT 'v_project_margin', 16, count(*), sum(gross_profit_usd) FROM $project_margin
    UNION ALL SELECT 'v_headcount_utilization', 7, count(*), sum(personnel_cost_usd) FROM $headcount_utilization
    UNION ALL SELECT 'v_ar_aging', 16, count(*), sum(outstanding_usd) FROM $ar_aging
    UNION ALL SELECT 'v_variance_ytd', 5, count(*), sum(favorable_variance_usd) FROM $variance_ytd
) AS views(view_name, column_count, row_count, control_total)
