-- uses: minute_bars
WITH bars AS (
    SELECT b.*, delivered_on FROM minute_bars b JOIN minute_lines USING (row_id)
)
SELECT symbol, date, d.delivered_on, min(b.delivered_on) AS first_delivered_on,
       count(*) FILTER (b.delivered_on = d.delivered_on) AS added_bars,
       last(close ORDER BY datetime, row_id) FILTER (b.delivered_on < d.delivered_on) AS close_before,
       last(close ORDER BY datetime, row_id) AS close_after,
       sum(volume::DOUBLE) FILTER (b.delivered_on < d.delivered_on) AS volume_before,
       sum(volume::DOUBLE) AS volume_after
FROM (SELECT DISTINCT symbol, date, delivered_on FROM bars) d JOIN bars b USING (symbol, date)
WHERE b.delivered_on <= d.delivered_on
GROUP BY symbol, date, d.delivered_on HAVING first_delivered_on < d.delivered_on
