-- uses: minute_bars, sessions
WITH kept AS (
    SELECT symbol, date, (epoch_us(datetime) - epoch_us(opens_at)) // 900000000 AS slot, volume::DOUBLE AS traded,
           traded / sum(traded) OVER (PARTITION BY symbol, date) AS share,
           count(DISTINCT date) OVER (PARTITION BY symbol) AS all_sessions
    FROM minute_bars JOIN sessions USING (date) WHERE datetime >= opens_at AND datetime < closes_at AND volume > 0
)
SELECT symbol, slot::INT AS slot, sum(traded) AS volume, count(DISTINCT date)::INT AS session_count,
       sum(share / all_sessions) AS mean_share
FROM kept GROUP BY ALL
