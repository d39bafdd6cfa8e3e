WITH payments AS (
    SELECT DISTINCT payment_id, invoice_id, customer_id, paid_date, ifnull(amount_usd, 0) AS amount FROM fact_payment
), by_reference AS (
    SELECT payment_id, invoice_id, amount FROM payments WHERE invoice_id IN (SELECT invoice_id FROM fact_invoice)
), open_payments AS (
    SELECT payment_id, customer_id, paid_date, amount,
           row_number() OVER (PARTITION BY customer_id, amount ORDER BY paid_date NULLS LAST, payment_id) AS nth
    FROM payments ANTI JOIN by_reference USING (payment_id)
    WHERE amount > 0 AND customer_id IS NOT NULL
), balances AS (
    SELECT invoice_id, customer_id, due_date, ifnull(invoice_amount_usd, 0) - ifnull(received, 0) AS amount
    FROM $current_invoices
    LEFT JOIN (SELECT invoice_id, sum(amount) AS received FROM by_reference GROUP BY 1) USING (invoice_id)
), open_invoices AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, amount ORDER BY due_date NULLS LAST, invoice_id) AS nth
    FROM balances WHERE amount > 0
), by_amount AS (
    SELECT payment_id, invoice_id, amount FROM open_payments JOIN open_invoices USING (customer_id, amount, nth)
), cash AS (
    SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY paid_date NULLS LAST, payment_id) AS upto
    FROM open_payments ANTI JOIN by_amount USING (payment_id)
), debts AS (
    SELECT *, sum(amount) OVER (PARTITION BY customer_id ORDER BY due_date NULLS LAST, invoice_id) AS upto
    FROM open_invoices ANTI JOIN by_amount USING (invoice_id)
), applied AS (
    SELECT 'reference' AS method, * FROM by_reference
    UNION ALL SELECT 'amount', * FROM by_amount
    UNION ALL SELECT 'oldest', payment_id, invoice_id,
        least(cash.upto, debts.upto) - greatest(cash.upto - cash.amount, debts.upto - debts.amount) AS overlap
    FROM cash JOIN debts USING (customer_id) WHERE overlap > 0
), unapplied AS (
    SELECT 'unapplied', payment_id, '', payments.amount - ifnull(sum(applied.amount), 0)
    FROM payments LEFT JOIN applied USING (payment_id)
    GROUP BY payment_id, payments.amount
)
SELECT payment_id, method, lines.invoice_id, customer_id, paid_date, lines.amount::DECIMAL(18, 2) AS applied_usd
FROM (FROM applied UNION ALL FROM unapplied) AS lines JOIN payments USING (payment_id)
WHERE lines.amount <> 0
