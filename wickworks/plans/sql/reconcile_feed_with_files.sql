-- uses: minute_bars, feed_messages
WITH files AS (
    SELECT symbol, datetime, date, [open, high, low, close, volume] AS in_file FROM minute_bars
    QUALIFY row_number() OVER (PARTITION BY symbol, datetime ORDER BY row_id DESC) = 1
), feed AS (
    SELECT symbol, datetime, datetime::DATE AS date,
           [CASE WHEN isfinite(x) THEN x END FOR x IN [open, high, low, close, volume::FLOAT]] AS in_feed
    FROM feed_messages SEMI JOIN stocks USING (symbol)
    QUALIFY row_number() OVER (PARTITION BY symbol, datetime ORDER BY msg_id DESC) = 1
)
SELECT symbol, date,
       count(*) FILTER (in_file IS NOT DISTINCT FROM in_feed) AS matching,
       count(*) FILTER (in_file IS DISTINCT FROM in_feed AND in_file IS NOT NULL AND in_feed IS NOT NULL) AS differing,
       count(*) FILTER (in_feed IS NULL) AS file_only, count(*) FILTER (in_file IS NULL) AS feed_only
FROM files FULL JOIN feed USING (symbol, datetime, date)
WHERE date IN (SELECT date FROM files INTERSECT SELECT date FROM feed)
GROUP BY symbol, date
