-- uses: typed_lines
SELECT file_name, symbol,
       CASE WHEN symbol IS NULL THEN 'bad_name' WHEN symbol IN (SELECT symbol FROM stocks) THEN 'loaded'
            ELSE 'unknown_symbol' END AS status,
       count(*) AS line_count, count(*) - count(datetime) AS bad_time_lines,
       5 * count(*) - count(open) - count(high) - count(low) - count(close) - count(volume) AS bad_number_cells,
       min(datetime) AS first_datetime, max(datetime) AS last_datetime
FROM typed_lines GROUP BY file_name, symbol
UNION ALL
SELECT symbol || '_minute.csv', symbol, 'no_file', 0, 0, 0, NULL, NULL
FROM stocks WHERE symbol || '_minute.csv' NOT IN (SELECT file_name FROM minute_lines)
