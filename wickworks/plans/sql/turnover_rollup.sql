-- uses: archive_days
SELECT industry, series, month, count(DISTINCT symbol) AS symbol_count, count(*) AS day_count,
       sum(volume)::BIGINT AS volume, sum(close * volume) AS turnover
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM archive_days JOIN stocks USING (symbol))
GROUP BY CUBE (industry, series, month) HAVING count(*) > 0
