-- uses: archive_indicators
WITH signals AS (
    SELECT symbol, n, close, unnest([
        CASE WHEN 30 - rsi > 1e-6 THEN 'oversold' END,
        CASE WHEN rsi - 70 > 1e-6 THEN 'overbought' END,
        CASE WHEN middle - reach - close > 1e-6 THEN 'below_band' END,
        CASE WHEN close - middle - reach > 1e-6 THEN 'above_band' END,
        CASE WHEN close - average > 1e-6 THEN 'above_average' END,
        'any_day']) AS signal_name
    FROM archive_indicators WHERE n > 50
), outcomes AS (
    SELECT signal_name, horizon, later.close / s.close - 1 AS outcome
    FROM (SELECT *, unnest([1, 5, 20]) AS horizon FROM signals WHERE signal_name IS NOT NULL) s
    JOIN archive_days later ON later.symbol = s.symbol AND later.n = s.n + horizon
)
SELECT signal_name, horizon, count(*) AS event_count, avg(outcome) AS mean_return, median(outcome) AS median_return,
       avg((outcome > 0)::INT) AS win_rate
FROM outcomes GROUP BY ALL
