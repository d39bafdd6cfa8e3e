FROM $validation_report WHERE check_name = 'MRR roll-forward'
