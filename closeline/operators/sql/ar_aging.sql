SELECT invoice_id, customer_id, customer_name, segment, region_name, project_id, invoice_type, issue_date, due_date,
       invoice_amount_usd, amount_paid_usd, outstanding_usd, invoice_status, days_past_due, aging_bucket, as_of_date
FROM $open_invoice_rows
