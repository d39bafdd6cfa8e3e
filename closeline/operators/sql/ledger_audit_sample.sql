WITH laid_out AS (
    SELECT *, sum(abs(amount_usd)) OVER (ORDER BY entry_id) AS running_total_usd, sum(abs(amount_usd)) OVER () AS whole
    FROM $ledger_entries
    WHERE month_start BETWEEN '2026-01-01' AND '2026-06-01' AND amount_usd <> 0
)
SELECT entry_id, month_start, account_id, amount_usd, running_total_usd, count(*)::INT AS hits
FROM laid_out
JOIN generate_series(1, 200) AS points(k)
    ON 400 * running_total_usd >= (2 * k - 1) * whole
        AND 400 * (running_total_usd - abs(amount_usd)) < (2 * k - 1) * whole
GROUP BY ALL
