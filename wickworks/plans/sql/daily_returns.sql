-- uses: archive_days
SELECT symbol, date, close / prev_close - 1 AS daily_return, n - 1 AS n FROM archive_days WHERE n > 1
