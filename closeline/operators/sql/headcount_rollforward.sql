WITH presence AS (
    SELECT employee_id, month_start,
           ifnull(min(department_id) FILTER (department_name IS NOT NULL), 'Unknown') AS department_id
    FROM fact_headcount_monthly LEFT JOIN dim_department USING (department_id) GROUP BY ALL
),
moves AS (
    SELECT month_start, earlier.department_id AS was, presence.department_id AS now,
           unnest(list_distinct([was, now])) AS place
    FROM presence
    FULL JOIN (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM presence) AS earlier
        USING (employee_id, month_start)
)
SELECT month_start, place AS department_id,
       count(*) FILTER (was = place) AS opening_heads, count(*) FILTER (was IS NULL) AS joiners,
       count(*) FILTER (was <> place) AS transfers_in, count(*) FILTER (now <> place) AS transfers_out,
       count(*) FILTER (now IS NULL) AS leavers, count(*) FILTER (now = place) AS closing_heads
FROM moves
WHERE month_start BETWEEN '2023-02-01' AND '2026-06-01'
GROUP BY ALL
