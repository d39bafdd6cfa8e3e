WITH sized AS (SELECT *, ln(abs(amount_usd)) AS size FROM $ledger_entries WHERE amount_usd <> 0),
peers AS (
    SELECT account_id, department_id, entry_type, count(*) AS peer_entries, avg(size) AS mean,
           stddev_samp(size) AS spread
    FROM sized WHERE month_start < '2026-01-01'
    GROUP BY ALL HAVING count(*) >= 30 AND count(DISTINCT size) > 1
)
SELECT entry_id, month_start, account_id, department_id, entry_type, amount_usd, peer_entries,
       (size - mean) / spread AS z_score
FROM sized JOIN peers USING (account_id, department_id, entry_type)
WHERE month_start >= '2026-01-01' AND z_score NOT BETWEEN -3 AND 3
