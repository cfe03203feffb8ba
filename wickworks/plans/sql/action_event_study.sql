-- uses: company_closes
WITH returns AS (
    SELECT symbol, date, price / lag(price) OVER history - 1 AS move, row_number() OVER history AS day
    FROM company_closes WINDOW history AS (PARTITION BY symbol ORDER BY date) QUALIFY move IS NOT NULL
), excesses AS (
    SELECT *, move - avg(move) OVER (PARTITION BY date) AS excess FROM returns
), events AS (
    SELECT a.symbol, kind, min(day) AS ex_day
    FROM company_actions a JOIN returns r ON r.symbol = a.symbol AND r.date BETWEEN ex_date AND ex_date + 7
    GROUP BY a.symbol, kind, ex_date
), means AS (
    SELECT kind, (day - ex_day)::INT AS day_offset, count(*) AS event_count, avg(excess) AS mean_excess,
           stddev_samp(excess) / sqrt(count(*)) AS standard_error
    FROM events JOIN excesses USING (symbol) WHERE abs(day - ex_day) <= 5 GROUP BY ALL
)
SELECT *, sum(mean_excess) OVER (PARTITION BY kind ORDER BY day_offset) AS cumulative_excess FROM means
