-- uses: minute_bars
WITH levels AS (
    SELECT symbol, date, floor(ln(close::DOUBLE) / 0.002) AS level, sum(volume::DOUBLE) AS volume,
           sum(close::DOUBLE * volume) AS turnover, min(close) AS lowest, max(close) AS highest
    FROM minute_bars WHERE close > 0 AND volume > 0 GROUP BY ALL
), stacked AS (
    SELECT *, sum(volume) OVER (PARTITION BY symbol, date ORDER BY level)
              / sum(volume) OVER (PARTITION BY symbol, date) AS share
    FROM levels
)
SELECT symbol, date, sum(volume) AS volume, last(turnover / volume ORDER BY volume, level) AS busiest_price,
       first(lowest ORDER BY level) FILTER (share > 0.15) AS value_low,
       first(highest ORDER BY level) FILTER (share >= 0.85) AS value_high
FROM stacked GROUP BY symbol, date
