WITH sums AS (
    SELECT customer_id, ifnull(sum(amount_usd) FILTER (statement_section = 'Revenue'), 0) AS revenue_usd,
           ifnull(sum(amount_usd) FILTER (statement_section = 'Cost of Revenue'), 0) AS direct_cost_usd
    FROM $ledger_entries JOIN dim_account USING (account_id)
    WHERE month_start BETWEEN '2025-07-01' AND '2026-06-01' AND statement_section IN ('Revenue', 'Cost of Revenue')
    GROUP BY ALL
),
cents AS (
    SELECT *, (100 * greatest(revenue_usd, 0))::HUGEINT AS weight, nullif(sum(weight) OVER (), 0) AS basis,
           (SELECT ifnull(100 * sum(direct_cost_usd), 0)::HUGEINT FROM sums WHERE customer_id IS NULL) AS pool
    FROM sums WHERE customer_id IS NOT NULL
),
floored AS (
    SELECT *, (pool * weight % basis + basis) % basis AS remainder, (pool * weight - remainder) // basis AS whole
    FROM cents
),
shared AS (
    SELECT *, row_number() OVER (ORDER BY weight > 0 DESC, remainder DESC, customer_id) <= pool - sum(whole) OVER ()
        AS extra
    FROM floored
)
SELECT customer_id, revenue_usd, direct_cost_usd, ifnull(whole + extra::INT, 0)::BIGINT * 0.01 AS shared_cost_usd,
       revenue_usd - direct_cost_usd - shared_cost_usd AS gross_profit_usd,
       round((gross_profit_usd / nullif(revenue_usd, 0))::DECIMAL(28, 12), 4) AS gross_margin_pct
FROM shared
