SELECT aging_bucket, count(*) AS invoice_count, sum(outstanding_usd) AS outstanding_usd,
       round((sum(outstanding_usd) / max(whole))::DECIMAL(28, 12), 4) AS share_of_open_ar
FROM (SELECT *, sum(outstanding_usd) OVER () AS whole FROM $open_invoice_rows)
GROUP BY 1 ORDER BY min(days_past_due) NULLS LAST
