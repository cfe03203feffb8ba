-- uses: typed_lines
WITH judged AS (
    SELECT row_id, file_name, concat_ws(',',
        CASE WHEN stocks.symbol IS NULL THEN 'unknown_file' END,
        CASE WHEN datetime IS NULL THEN 'bad_time' END,
        CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'bad_number' END,
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'bad_price' END,
        CASE WHEN volume < 0 THEN 'bad_volume' END,
        CASE WHEN high < low OR high < open OR high < close OR low > open OR low > close THEN 'bad_range' END
    ) AS reasons
    FROM typed_lines LEFT JOIN stocks ON typed_lines.symbol = stocks.symbol
)
SELECT * FROM judged WHERE reasons <> ''
