FROM $validation_report WHERE check_name = 'Region weights equal 1.0'
