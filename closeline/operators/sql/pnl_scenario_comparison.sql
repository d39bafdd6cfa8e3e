FROM $monthly_pnl WHERE year(month_start) >= 2026 ORDER BY 1, 2
