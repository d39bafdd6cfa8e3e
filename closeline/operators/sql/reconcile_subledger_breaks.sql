SELECT control, month_start, ifnull(item, '<null>') AS item_id,
       ifnull(sum(amount) FILTER (NOT in_ledger), 0) AS subledger_usd,
       ifnull(sum(amount) FILTER (in_ledger), 0) AS ledger_usd,
       subledger_usd - ledger_usd AS difference_usd,
       CASE count(*) FILTER (in_ledger)
           WHEN 0 THEN 'missing_in_ledger' WHEN count(*) THEN 'missing_in_subledger' ELSE 'amount'
       END AS break_type
FROM $tie_out_lines
GROUP BY 1, 2, 3
HAVING abs(difference_usd) > 0.05
