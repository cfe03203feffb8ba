-- uses: archive_days
WITH judged AS (
    SELECT *, median(volume::DOUBLE) OVER (PARTITION BY symbol ORDER BY date
                                           ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS median_volume
    FROM archive_days
)
SELECT symbol, date, volume, median_volume, volume / median_volume AS volume_ratio,
       EXISTS (SELECT 1 FROM corporate_actions a WHERE a.symbol = d.symbol AND abs(ex_date - d.date) <= 3)
           AS near_action
FROM judged d WHERE n > 20 AND median_volume > 0 AND volume > 3 * median_volume
