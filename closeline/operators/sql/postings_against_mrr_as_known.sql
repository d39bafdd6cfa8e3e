-- Every entry paired with all versions that it could have known; the best one stays.
SELECT entry_id, entry.customer_id, entry.month_start, posted_at, amount_usd,
       known.month_start AS known_month, known.loaded_at AS known_loaded_at,
       ending_mrr_usd AS known_mrr_usd, recognized_revenue_usd AS known_revenue_usd,
       CASE WHEN known.month_start IS NULL THEN 'none'
            WHEN known.month_start < entry.month_start THEN 'earlier_month'
            WHEN known.loaded_at < last_load THEN 'restated'
            ELSE 'final'
       END AS status
FROM $ledger_entries AS entry
LEFT JOIN (
    SELECT *, max(loaded_at) OVER (PARTITION BY customer_id, month_start) AS last_load FROM fact_subscription_mrr
) AS known
    ON known.customer_id = entry.customer_id AND known.loaded_at <= posted_at AND known.month_start <= entry.month_start
WHERE entry.customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY known.month_start DESC, known.loaded_at DESC) = 1
