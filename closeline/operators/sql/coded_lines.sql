-- Ledger and plan rows whose three codes are known. `amount` is never null; `profit` is negative for costs.
SELECT lines.*, account_code, account_name, statement_section, pnl_line, sort_order,
       department_name, function_group, budget_owner, region_name,
       ifnull(amount_usd, 0) AS amount, if(statement_section = 'Revenue', amount, -amount) AS profit
FROM (
    SELECT *, 'Actual' AS scenario FROM fact_gl_actuals
    UNION ALL BY NAME SELECT *, '' AS customer_id, '' AS project_id FROM fact_plan
) AS lines
JOIN dim_account USING (account_id)
JOIN dim_department USING (department_id)
JOIN dim_region USING (region_id)
