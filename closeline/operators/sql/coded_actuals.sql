FROM $coded_lines WHERE scenario = 'Actual'
