-- uses: all_indicators
WITH origins AS (
    SELECT symbol, b.date, avg((delivered_on = (SELECT max(delivered_on) FROM minute_lines))::INT) AS share
    FROM minute_bars b JOIN minute_lines USING (row_id) GROUP BY ALL
)
SELECT * EXCLUDE (true_range, share), CASE share WHEN 1 THEN 'new' WHEN 0 THEN 'old' ELSE 'both' END AS bars_from
FROM all_indicators JOIN origins USING (symbol, date)
