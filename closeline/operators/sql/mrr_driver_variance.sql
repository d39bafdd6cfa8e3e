WITH sides AS (
    SELECT true AS is_actual, month_start, region_id, COLUMNS('(opening|new|expansion|contraction|churn)_mrr_usd')
    FROM $current_subscriptions
    UNION ALL BY NAME
    SELECT false AS is_actual, month_start, region_id, COLUMNS('_mrr_usd')
    FROM (SELECT DISTINCT * FROM fact_budget_driver)
), drivers AS (
    SELECT is_actual, month_start, ifnull(dim_region.region_id, 'Unknown') AS region_id,
           unnest(['opening', 'new', 'expansion', 'contraction', 'churn']) AS driver,
           ifnull(unnest([if(month_start = '2026-01-01', opening_mrr_usd, 0), new_mrr_usd, expansion_mrr_usd,
                          contraction_mrr_usd, churn_mrr_usd]), 0) AS mrr
    FROM sides LEFT JOIN dim_region ON dim_region.region_id = sides.region_id
    WHERE month_start BETWEEN '2026-01-01' AND '2026-06-01'
), signed AS (
    SELECT *, if(is_actual, 1, -1) * if(driver IN ('contraction', 'churn'), -1, 1) * mrr AS favorable,
           if(driver = 'opening', 6, 6.5 - month(month_start)) AS months_in_effect
    FROM drivers
)
SELECT region_id, driver, sum(if(is_actual, mrr, 0)) AS actual_mrr_usd, sum(if(is_actual, 0, mrr)) AS budget_mrr_usd,
       sum(favorable) AS favorable_mrr_usd, round(sum(favorable * months_in_effect), 2) AS revenue_effect_usd
FROM signed
GROUP BY 1, 2
