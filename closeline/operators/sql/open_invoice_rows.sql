-- Invoice rows with a balance, a known customer and region, and their bucket.
SELECT *, (as_of_date - due_date)::INT AS days_past_due, $aging_bucket AS aging_bucket
FROM fact_invoice
JOIN dim_customer USING (customer_id)
JOIN dim_region USING (region_id)
WHERE outstanding_usd > 0
