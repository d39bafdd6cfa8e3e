FROM $validation_report WHERE check_name = 'Project gross-profit equation'
