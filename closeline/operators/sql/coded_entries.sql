SELECT DISTINCT ON (entry_id) * FROM $coded_actuals
