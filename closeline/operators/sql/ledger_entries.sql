-- Each ledger entry once.
SELECT DISTINCT ON (entry_id) * FROM fact_gl_actuals
