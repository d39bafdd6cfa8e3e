FROM $close_control_report WHERE check_order = 7
