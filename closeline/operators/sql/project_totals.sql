-- Each project's hours and amounts over all months.
SELECT project_id, sum(COLUMNS('.*_(usd|hours)')) FROM fact_project_financials GROUP BY 1
