-- uses: minute_bars
WITH marked AS (SELECT *, max(row_id) OVER (PARTITION BY symbol, datetime) AS kept_row_id FROM minute_bars)
SELECT symbol, datetime, count(*) AS line_count, count(DISTINCT (open, high, low, close, volume)) AS version_count,
       kept_row_id, coalesce(sum(volume::DOUBLE) FILTER (row_id <> kept_row_id), 0) AS surplus_volume
FROM marked GROUP BY symbol, datetime, kept_row_id HAVING count(*) > 1
