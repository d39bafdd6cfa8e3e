-- The five aging bands of days_past_due. An unknown age falls into the oldest.
CASE WHEN days_past_due <= 0 THEN 'Current'
     WHEN days_past_due <= 30 THEN '1-30 days'
     WHEN days_past_due <= 60 THEN '31-60 days'
     WHEN days_past_due <= 90 THEN '61-90 days'
     ELSE '90+ days' END
