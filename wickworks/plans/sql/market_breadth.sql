-- uses: archive_days
SELECT date, count(*) AS symbol_count, count(*) FILTER (close > prev_close) AS advancers,
       count(*) FILTER (close < prev_close) AS decliners, count(*) FILTER (close = prev_close) AS unchanged,
       coalesce(sum(volume) FILTER (close > prev_close), 0)::BIGINT AS up_volume,
       coalesce(sum(volume) FILTER (close < prev_close), 0)::BIGINT AS down_volume,
       count(*) FILTER (close - average > 1e-6) AS above_average,
       (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line
FROM (SELECT *, avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS 50 PRECEDING) AS average FROM archive_days)
GROUP BY date
