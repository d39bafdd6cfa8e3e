SELECT month_start, scenario, account_id, account_code, account_name, statement_section, pnl_line, sort_order,
       department_id, department_name, function_group, region_id, region_name, business_line, customer_id, project_id,
       amount_usd
FROM $coded_lines
