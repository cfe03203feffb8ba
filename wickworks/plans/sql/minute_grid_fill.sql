-- uses: feed_bars, sessions
WITH kept AS (SELECT * FROM feed_bars JOIN sessions USING (date) WHERE datetime >= opens_at AND datetime < closes_at),
grid AS (
    SELECT symbol, date, unnest(range(opens_at, closes_at, INTERVAL 1 MINUTE)) AS minute_start
    FROM (SELECT DISTINCT symbol, date, opens_at, closes_at FROM kept)
)
SELECT g.symbol, g.date, minute_start, count(*) FILTER (datetime >= minute_start) AS bar_count,
       coalesce(sum(volume) FILTER (datetime >= minute_start), 0)::BIGINT AS volume,
       arg_max(close, datetime) AS close, max(datetime) AS price_time
FROM grid g LEFT JOIN kept k ON k.symbol = g.symbol AND k.date = g.date AND datetime < minute_start + INTERVAL 1 MINUTE
GROUP BY ALL
