SELECT row_number() OVER (ORDER BY abs(favorable_variance_usd) DESC, pnl_line)::INT AS variance_rank, *,
       if(favorable_variance_usd >= 0, 'Favorable', 'Unfavorable') AS variance_status
FROM $variance_ytd
ORDER BY variance_rank
