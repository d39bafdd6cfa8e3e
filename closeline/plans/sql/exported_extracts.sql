SELECT * REPLACE (ifnull(control_total, 0) AS control_total)
FROM (
    SELECT 'quality_checks', 6, count(*), sum(difference) FROM $close_control_report
    UNION ALL SELECT 'monthly_pnl', 16, count(*), sum(total_revenue_usd) FROM $monthly_pnl
    UNION ALL SELECT 'arr_bridge', 8, count(*), sum(ending_arr_usd) FROM $arr_bridge_monthly
    UNION ALL SELECT 'monthly_kpi', 9, count(*), sum(adjusted_ebitda_usd) FROM $monthly_kpi
    UNION ALL SELECT 'ar_aging', 16, count(*), sum(outstanding_usd) FROM $ar_aging
    UNION ALL SELECT 'variance_ytd', 5, count(*), sum(favorable_variance_usd) FROM $variance_ytd
    UNION ALL SELECT 'customer_ttm', 10, count(*), sum(total_revenue_usd) FROM $customer_ttm_ranking
) AS extracts(extract_name, column_count, row_count, control_total)
