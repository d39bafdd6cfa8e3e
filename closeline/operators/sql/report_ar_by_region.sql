SELECT region_id, region_name, count(*) AS invoice_count, sum(outstanding_usd) AS open_ar_usd,
       sum(if(as_of_date > due_date OR due_date IS NULL, outstanding_usd, 0)) AS past_due_usd,
       round((past_due_usd / open_ar_usd)::DECIMAL(28, 12), 4) AS past_due_share,
       round((open_ar_usd / max(whole))::DECIMAL(28, 12), 4) AS share_of_open_ar
FROM (SELECT *, sum(outstanding_usd) OVER () AS whole FROM $open_invoice_rows)
GROUP BY 1, 2
