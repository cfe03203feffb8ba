-- uses: sector_daily_change
SELECT industry, date, avg_close,
       avg(avg_close) OVER (PARTITION BY industry ORDER BY date ROWS 50 PRECEDING) AS moving_average, 50 AS period
FROM sector_daily_change
