-- uses: feed_bars, sessions
WITH kept AS (
    SELECT *, datetime < opens_at + INTERVAL 30 MINUTE AS opening
    FROM feed_bars JOIN sessions USING (date) WHERE datetime >= opens_at AND datetime < closes_at
), ranges AS (
    SELECT symbol, date, max(high) FILTER (opening) AS range_high, min(low) FILTER (opening) AS range_low,
           arg_max(close, datetime)::DOUBLE AS last_close
    FROM kept GROUP BY ALL HAVING bool_or(opening)
)
SELECT r.symbol, r.date, range_high, range_low, datetime AS breakout_time,
       CASE WHEN close > range_high THEN 'up' WHEN close < range_low THEN 'down' END AS direction,
       last_close / close - 1 AS return_to_close
FROM ranges r LEFT JOIN kept k
  ON k.symbol = r.symbol AND k.date = r.date AND NOT opening AND (close > range_high OR close < range_low)
QUALIFY row_number() OVER (PARTITION BY r.symbol, r.date ORDER BY datetime) = 1
