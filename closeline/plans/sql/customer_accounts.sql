SELECT customer_id, customer_name, segment, count(facts.customer_id) AS fact_rows,
       ifnull(sum(amount_usd) FILTER (account_id IN ('A4000', 'A4010', 'A4020')), 0) AS ledger_revenue_usd,
       ifnull(sum(recognized_revenue_usd), 0) AS subscription_revenue_usd,
       ifnull(sum(revenue_usd), 0) AS services_revenue_usd,
       ifnull(sum(invoice_amount_usd), 0) AS invoiced_usd, ifnull(sum(outstanding_usd), 0) AS outstanding_usd
FROM dim_customer
LEFT JOIN (
    FROM fact_gl_actuals UNION ALL BY NAME FROM fact_subscription_mrr
    UNION ALL BY NAME FROM fact_project_financials UNION ALL BY NAME FROM fact_invoice
) AS facts USING (customer_id)
GROUP BY customer_id, customer_name, segment
