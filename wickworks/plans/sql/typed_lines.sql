WITH trimmed AS (
    SELECT row_id, file_name, delivered_on,
           trim(COLUMNS('^(date|open|high|low|close|volume)$'),
                ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
    FROM minute_lines
), cast_cells AS (
    SELECT row_id, file_name, delivered_on,
           CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                                             || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
                     AND date NOT LIKE '0000%'
                THEN try_cast(regexp_replace(date, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                     - coalesce(try_cast(regexp_extract(date, '\+(\d\d:\d\d)$', 1) AS INTERVAL), INTERVAL 0 HOUR)
                     + coalesce(try_cast(regexp_extract(date, '-(\d\d:\d\d)$', 1) AS INTERVAL), INTERVAL 0 HOUR)
           END AS datetime,
           try_cast(regexp_extract(COLUMNS('^(open|high|low|close|volume)$'),
                                   '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS FLOAT)
    FROM trimmed
)
SELECT row_id, file_name, delivered_on,
       nullif(regexp_extract(file_name, '(?s)^(.*)_minute\.csv$', 1), '') AS symbol,
       datetime, datetime::DATE AS date,
       CASE WHEN isfinite(open) THEN open END AS open,
       CASE WHEN isfinite(high) THEN high END AS high,
       CASE WHEN isfinite(low) THEN low END AS low,
       CASE WHEN isfinite(close) THEN close END AS close,
       CASE WHEN isfinite(volume) THEN volume END AS volume
FROM cast_cells
