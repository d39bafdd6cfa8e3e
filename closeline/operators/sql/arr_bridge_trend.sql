FROM $arr_bridge_monthly WHERE year(month_start) >= 2025 ORDER BY 1
