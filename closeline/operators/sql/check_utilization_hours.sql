FROM $validation_report WHERE check_name = 'Utilization hours equation'
