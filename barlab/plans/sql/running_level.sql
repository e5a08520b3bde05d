WITH days AS (
  SELECT symbol, step_date, sum(CASE WHEN isfinite(points) THEN points ELSE 0 END) AS day_points
  FROM (SELECT DISTINCT * FROM level_steps)
  WHERE symbol IS NOT NULL AND step_date IS NOT NULL
  GROUP BY ALL
)
SELECT *, 100 + sum(day_points) OVER (PARTITION BY symbol ORDER BY step_date) AS price_level
FROM days
