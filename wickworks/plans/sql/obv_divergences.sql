-- uses: archive_indicators
SELECT symbol, date,
       CASE WHEN close > max(close) OVER earlier AND obv < max(obv) OVER earlier THEN 'bearish'
            WHEN close < min(close) OVER earlier AND obv > min(obv) OVER earlier THEN 'bullish' END AS kind,
       close::FLOAT AS close, obv,
       CASE kind WHEN 'bearish' THEN max(obv) OVER earlier ELSE min(obv) OVER earlier END AS prior_obv_extreme
FROM archive_indicators
WINDOW earlier AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY n > 20 AND kind IS NOT NULL
