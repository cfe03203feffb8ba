-- uses: minute_bars
WITH judged AS (
    SELECT row_id, symbol, datetime, close, median(close::DOUBLE) OVER around AS neighbour_median
    FROM minute_bars WHERE close > 0
    WINDOW around AS (PARTITION BY symbol, date ORDER BY datetime, row_id
                      ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
    QUALIFY count(*) OVER around >= 4
)
SELECT * FROM judged WHERE close > 1.25 * neighbour_median OR neighbour_median > 1.25 * close::DOUBLE
