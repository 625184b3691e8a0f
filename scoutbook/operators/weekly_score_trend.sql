SELECT CAST(date_trunc('week', timezone('UTC', scheduled)) AS DATE) AS week_start, count(*) AS matches,
  sum(red_score + blue_score) / (2.0 * count(*)) AS mean_alliance_score, avg(abs(red_score - blue_score)) AS mean_abs_margin
FROM stored_matches WHERE scored = true AND red_score IS NOT NULL AND blue_score IS NOT NULL AND scheduled IS NOT NULL GROUP BY 1
