-- uses: archive_days
SELECT symbol, date, period, avg(close) OVER span AS moving_average, (count(*) OVER span)::INT AS day_count
FROM archive_days, (SELECT unnest([5, 10, 20, 50, 100, 200]) AS period)
WINDOW span AS (PARTITION BY symbol, period ORDER BY date ROWS period PRECEDING)
