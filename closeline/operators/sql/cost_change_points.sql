-- Every possible segment is priced. Step k of the search keeps the best way to each month with k segments.
WITH RECURSIVE points AS MATERIALIZED (
    SELECT *, row_number() OVER by_month AS place, abs(ratio - lag(ratio) OVER by_month) AS step
    FROM $monthly_cost_ratios
    WINDOW by_month AS (PARTITION BY metric, region_id ORDER BY month_start)
), series AS (
    SELECT metric, region_id, count(*) AS length, 4 * ifnull(quantile_disc(step, 0.5), 0) AS price
    FROM points
    GROUP BY ALL
), members AS (
    SELECT *, quantile_disc(ratio, 0.5) OVER (PARTITION BY metric, region_id, start, stop) AS level
    FROM series JOIN points USING (metric, region_id),
         range(place) AS starts(start), generate_series(place, length) AS stops(stop)
    WHERE stop - start >= least(length, 2)
), segments AS MATERIALIZED (
    SELECT metric, region_id, start, stop, level, min(month_start) AS first_month, max(month_start) AS last_month,
           sum(abs(ratio - level)) + if(start > 0, price, 0) AS cost
    FROM members
    GROUP BY metric, region_id, start, stop, level, price
), ways AS (
    SELECT metric, region_id, 0::BIGINT AS start, 0::DECIMAL(38, 6) AS cost, [0::BIGINT] AS borders FROM series
    UNION ALL
    SELECT metric, region_id, stop, ways.cost + segments.cost, list_append(borders, stop)
    FROM ways JOIN segments USING (metric, region_id, start)
    QUALIFY row_number() OVER (PARTITION BY metric, region_id, stop ORDER BY ways.cost + segments.cost, borders) = 1
), best AS (
    SELECT metric, region_id, first(borders ORDER BY cost, len(borders), borders) AS borders
    FROM ways JOIN series USING (metric, region_id)
    WHERE start = length
    GROUP BY ALL
)
SELECT metric, region_id, first_month, last_month, (stop - start)::INTEGER AS months, level::DECIMAL(28, 6) AS level,
       (level - lag(level) OVER (PARTITION BY metric, region_id ORDER BY start))::DECIMAL(28, 6) AS level_change
FROM (SELECT metric, region_id, unnest(borders[:-2]) AS start, unnest(borders[2:]) AS stop FROM best)
JOIN segments USING (metric, region_id, start, stop)
