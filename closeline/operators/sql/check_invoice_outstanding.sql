FROM $validation_report WHERE check_name = 'invoice_outstanding_equation'
