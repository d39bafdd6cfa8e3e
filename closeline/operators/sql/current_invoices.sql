-- Each invoice once, in its latest snapshot. With DISTINCT ON under a join, DuckDB 2.0 gives varying results.
FROM fact_invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY as_of_date DESC) = 1
