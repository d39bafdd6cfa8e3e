-- All facts in one wide table; a column that a fact lacks is null.
WITH facts AS (
    SELECT 'fact_gl_actuals' AS table_name, amount_usd AS control, * FROM fact_gl_actuals
    UNION ALL BY NAME SELECT 'fact_plan' AS table_name, amount_usd AS control, * FROM fact_plan
    UNION ALL BY NAME
    SELECT 'fact_subscription_mrr' AS table_name, recognized_revenue_usd AS control, * FROM fact_subscription_mrr
    UNION ALL BY NAME
    SELECT 'fact_headcount_monthly' AS table_name, total_personnel_cost_usd AS control, * FROM fact_headcount_monthly
    UNION ALL BY NAME
    SELECT 'fact_utilization_monthly' AS table_name, billable_hours AS control, * FROM fact_utilization_monthly
    UNION ALL BY NAME
    SELECT 'fact_project_financials' AS table_name, revenue_usd AS control, * FROM fact_project_financials
    UNION ALL BY NAME SELECT 'fact_invoice' AS table_name, outstanding_usd AS control, * FROM fact_invoice
), repaired AS (
    SELECT * EXCLUDE (account_id, department_id, region_id, customer_id, project_id),
           [account_id, department_id, region_id, customer_id, project_id] AS given,
           [nullif(translate(trim(id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')
            FOR id IN [account_id, department_id, region_id, customer_id, project_id]] AS ids
    FROM facts
), different AS (
    SELECT * EXCLUDE (given), count(*) AS copies, bool_and(given IS DISTINCT FROM ids) AS is_changed
    FROM repaired GROUP BY ALL
), judged AS (
    SELECT table_name, control, copies,
           CASE WHEN ids[4] IS NOT NULL AND loaded_at < max(loaded_at) OVER (PARTITION BY ids[4], month_start)
                  OR as_of_date < max(as_of_date) OVER (PARTITION BY invoice_id) THEN 'superseded'
                WHEN 'account_id' IN links AND (ids[1] IN (SELECT account_id FROM dim_account)) IS NOT true
                  OR 'department_id' IN links AND (ids[2] IN (SELECT department_id FROM dim_department)) IS NOT true
                  OR 'region_id' IN links AND (ids[3] IN (SELECT region_id FROM dim_region)) IS NOT true
                    THEN 'quarantined'
                WHEN is_changed THEN 'repaired'
                ELSE 'kept'
           END AS outcome
    FROM different JOIN $declared_tables USING (table_name)
)
SELECT table_name, outcome, sum(n)::BIGINT AS row_count, ifnull(sum(n * control), 0) AS control_total
FROM (
    SELECT table_name, outcome, control, 1 AS n FROM judged
    UNION ALL SELECT table_name, 'copy', control, copies - 1 FROM judged WHERE copies > 1
)
GROUP BY table_name, outcome
