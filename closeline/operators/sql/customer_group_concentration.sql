-- Lists every ancestor of every customer. A top has no known owner or is its own ancestor.
WITH RECURSIVE owners AS (
    SELECT customer_id, parent_customer_id AS ancestor FROM dim_customer
    WHERE parent_customer_id IN (SELECT customer_id FROM dim_customer)
),
ancestors AS (
    FROM owners
    UNION SELECT ancestors.customer_id, owners.ancestor
    FROM ancestors JOIN owners ON owners.customer_id = ancestors.ancestor
),
tops AS (
    SELECT customer_id AS ancestor FROM dim_customer ANTI JOIN owners USING (customer_id)
    UNION SELECT ancestor FROM ancestors WHERE ancestor = customer_id
),
membership AS (
    SELECT customer_id, min(ancestor) AS group_id
    FROM (FROM ancestors UNION SELECT customer_id, customer_id FROM dim_customer) SEMI JOIN tops USING (ancestor)
    GROUP BY ALL
),
sums AS (
    SELECT group_id, count(DISTINCT customer_id) AS members, ifnull(sum(revenue), 0) AS revenue_ttm_usd
    FROM membership LEFT JOIN $trailing_revenue_rows USING (customer_id) GROUP BY ALL
)
SELECT rank() OVER (ORDER BY -revenue_ttm_usd, group_id) AS revenue_rank, group_id, customer_name AS group_name,
       members, revenue_ttm_usd,
       round((revenue_ttm_usd / nullif(sum(revenue_ttm_usd) OVER (), 0))::DECIMAL(28, 12), 4) AS revenue_share
FROM sums JOIN dim_customer ON customer_id = group_id
