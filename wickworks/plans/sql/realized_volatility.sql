-- uses: feed_bars
WITH prices AS (
    SELECT symbol, date, time_bucket(INTERVAL 5 MINUTE, datetime) AS slot, arg_max(close, datetime)::DOUBLE AS price
    FROM feed_bars GROUP BY ALL
), moves AS (
    SELECT *, abs(ln(price / lag(price) OVER day)) AS move,
           abs(ln(lag(price) OVER day / lag(price, 2) OVER day)) AS before
    FROM prices WINDOW day AS (PARTITION BY symbol, date ORDER BY slot)
)
SELECT symbol, date, count(move)::INT AS return_count, sqrt(sum(move * move)) AS realized_volatility,
       sqrt(pi() / 2 * sum(move * before)) AS bipower_volatility, max(move) AS largest_move
FROM moves GROUP BY ALL HAVING count(move) >= 2
