WITH roster AS (
    SELECT DISTINCT ON (employee_id) employee_id, department_id, region_id,
           monthly_base_salary_usd::DECIMAL(28, 2) AS salary, ifnull(bonus_accrual_usd, 0)::DECIMAL(28, 2) AS bonus
    FROM fact_headcount_monthly
    WHERE month_start = '2026-06-01' AND monthly_base_salary_usd IS NOT NULL
    ORDER BY salary DESC, bonus_accrual_usd DESC NULLS LAST, department_id NULLS LAST, region_id NULLS LAST
)
SELECT employee_id, day::DATE AS month_start, department_id, region_id,
       round(salary * if(year(day) = 2027, 1.035, 1.000), 2) AS monthly_base_salary_usd,
       round(bonus * if(year(day) = 2027, 1.035, 1.000), 2) AS bonus_accrual_usd,
       round(monthly_base_salary_usd * 0.15, 2) AS benefits_usd,
       round(monthly_base_salary_usd * 0.0765, 2) AS payroll_taxes_usd,
       list_sum([monthly_base_salary_usd, bonus_accrual_usd, benefits_usd, payroll_taxes_usd])
           AS total_personnel_cost_usd
FROM roster, generate_series(DATE '2026-07-01', DATE '2027-12-01', INTERVAL 1 MONTH) AS months(day)
