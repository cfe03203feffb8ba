-- uses: archive_days
WITH averaged AS (
    SELECT symbol, date, n, avg(close) OVER (history ROWS 50 PRECEDING) AS fast_average,
           avg(close) OVER (history ROWS 200 PRECEDING) AS slow_average
    FROM archive_days WINDOW history AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date, CASE WHEN fast_average > slow_average THEN 'golden' ELSE 'death' END AS direction,
       fast_average, slow_average
FROM averaged WHERE n > 200 AND abs(fast_average - slow_average) > 1e-6
QUALIFY direction <> lag(direction) OVER (PARTITION BY symbol ORDER BY date)
