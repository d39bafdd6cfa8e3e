WITH billed AS (SELECT customer_id, month_start, recognized_revenue_usd AS recognized FROM $current_subscriptions),
posted AS (
    SELECT customer_id, month_start, sum(amount_usd) AS amount
    FROM $ledger_entries WHERE account_id = 'A4000' AND customer_id IS NOT NULL GROUP BY ALL
)
SELECT month_start, ifnull(sum(recognized), 0) AS subledger_usd, ifnull(sum(amount), 0) AS ledger_usd,
       subledger_usd - ledger_usd AS difference_usd,
       count(*) FILTER (abs(ifnull(recognized, 0) - ifnull(amount, 0)) > 0.05) AS open_breaks,
       if(abs(difference_usd) > 0.05, 'FAIL', 'PASS') AS status
FROM billed FULL JOIN posted USING (customer_id, month_start)
GROUP BY 1
