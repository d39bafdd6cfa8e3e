FROM $validation_report WHERE check_name = 'Headcount personnel-cost equation'
