SELECT period_start AS month_start, * EXCLUDE (period_type, period_start, months_present)
FROM $statements_by_period WHERE period_type = 'Month'
