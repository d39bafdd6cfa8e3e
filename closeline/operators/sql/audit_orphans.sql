SELECT customer_id FROM fact_subscription_mrr ANTI JOIN dim_customer USING (customer_id)
