SELECT 'audit' AS stage, 'validation_report' AS output_name, count(*) AS row_count,
       count(*) FILTER (failing_rows > 0) AS failed_checks
FROM $validation_report
UNION ALL SELECT 'audit', 'source_audit_report', count(*), NULL FROM $declared_tables
UNION ALL SELECT 'controls', 'close_control_report', count(*), count(*) FILTER (status = 'FAIL')
FROM $close_control_report
UNION ALL SELECT 'views', view_name[3:], row_count, NULL FROM $published_views
UNION ALL SELECT 'analyses', 'pnl_scenario_comparison', count(*), NULL FROM $pnl_scenario_comparison
UNION ALL SELECT 'analyses', 'variance_ranking', count(*), NULL FROM $variance_ranking
UNION ALL SELECT 'analyses', 'arr_bridge_trend', count(*), NULL FROM $arr_bridge_trend
UNION ALL SELECT 'analyses', 'customer_concentration', count(*), NULL FROM $customer_concentration
UNION ALL SELECT 'analyses', 'project_margin_exceptions', count(*), NULL FROM $project_margin_exceptions
UNION ALL SELECT 'analyses', 'headcount_trend', count(*), NULL FROM $headcount_trend
UNION ALL SELECT 'analyses', 'ar_aging_summary', count(*), NULL FROM $ar_aging_summary
