-- uses: adjusted_prices
WITH moves AS (
    SELECT symbol, date, d.close * volume AS turnover, adjusted_close / lag(adjusted_close) OVER history - 1 AS move,
           lag(adjusted_close) OVER history / lag(adjusted_close, 2) OVER history - 1 AS previous_move
    FROM archive_days d JOIN adjusted_prices USING (symbol, date) WINDOW history AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, date_trunc('month', date)::DATE AS month, count(*)::INT AS day_count, avg(turnover) AS mean_turnover,
       avg(1e6 * abs(move) / nullif(turnover, 0)) AS price_impact,
       2 * sqrt(greatest(-covar_samp(move, previous_move), 0)) AS implied_spread,
       avg((abs(move) < 1e-12)::INT) AS unchanged_share
FROM moves WHERE move IS NOT NULL GROUP BY ALL
