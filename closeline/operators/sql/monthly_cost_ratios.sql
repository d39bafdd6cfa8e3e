SELECT metric, area AS region_id, month_start,
       (sign(part) * ((abs(part) * 200000000 + whole * 100)::HUGEINT // (whole * 200)::HUGEINT))::DECIMAL(28, 0)
           * 0.000001 AS ratio
FROM $monthly_cost_fractions
WHERE whole > 0
