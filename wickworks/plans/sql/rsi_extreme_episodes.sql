-- uses: archive_indicators
WITH zoned AS (
    SELECT *, CASE WHEN round(rsi, 6) > 70 THEN 'overbought' WHEN round(rsi, 6) < 30 THEN 'oversold' END AS zone,
           n - row_number() OVER (PARTITION BY symbol, zone ORDER BY date) AS run,
           max(date) OVER (PARTITION BY symbol) AS last_date
    FROM archive_indicators WHERE n > 14
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, zone, count(*)::INT AS day_count,
       CASE zone WHEN 'overbought' THEN max(rsi) ELSE min(rsi) END AS extreme_rsi, max(date) = last_date AS ongoing
FROM zoned WHERE zone IS NOT NULL GROUP BY symbol, zone, run, last_date
