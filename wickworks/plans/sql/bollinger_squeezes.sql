-- uses: archive_indicators
WITH squeezes AS (
    SELECT symbol, date, n, 2 * reach / middle AS bandwidth FROM archive_indicators WHERE n >= 20
    WINDOW earlier AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 60 AND bandwidth < min(bandwidth) OVER earlier - 1e-9
), breakouts AS (
    SELECT symbol, date, n, CASE WHEN close > middle THEN 'up' ELSE 'down' END AS side
    FROM archive_indicators WHERE abs(close - middle) > reach + 1e-6
)
SELECT s.symbol, s.date, bandwidth, min(b.date) AS breakout_date, arg_min(side, b.date) AS direction
FROM squeezes s LEFT JOIN breakouts b ON b.symbol = s.symbol AND b.n - s.n BETWEEN 1 AND 20 GROUP BY ALL
