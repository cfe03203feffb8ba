-- uses: all_indicators
WITH latest AS (
    SELECT * FROM all_indicators WHERE close IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
)
SELECT symbol, industry, date, close, moving_average, rsi_14, bollinger_upper, bollinger_lower, atr, obv,
       CASE WHEN round(rsi_14, 4) > 70 THEN 'overbought' WHEN round(rsi_14, 4) < 30 THEN 'oversold'
            WHEN date IS NOT NULL THEN 'neutral' END AS rsi_zone,
       CASE WHEN date IS NOT NULL
            THEN rank() OVER (PARTITION BY industry ORDER BY round(rsi_14, 4) DESC NULLS LAST)
                END::INT AS industry_rank,
       (max(date) OVER () - date)::INT AS days_stale
FROM stocks LEFT JOIN latest USING (symbol)
