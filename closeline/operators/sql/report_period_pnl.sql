FROM $statements_by_period WHERE period_type <> 'Month'
