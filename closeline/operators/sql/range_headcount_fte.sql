FROM fact_headcount_monthly WHERE fte <= 0 OR fte > 1
