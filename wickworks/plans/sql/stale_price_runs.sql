-- uses: archive_days
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date)
              - row_number() OVER (PARTITION BY symbol, close ORDER BY date) AS run
    FROM archive_days
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS day_count, close::FLOAT AS close,
       sum(volume)::BIGINT AS volume
FROM runs GROUP BY symbol, close, run HAVING day_count >= 3
