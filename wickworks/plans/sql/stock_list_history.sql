WITH editions AS (
    SELECT list_date, row_number() OVER (ORDER BY list_date) AS edition,
           lead(list_date) OVER (ORDER BY list_date) AS next_date
    FROM (SELECT DISTINCT list_date FROM stock_list)
), listed AS (
    SELECT * FROM stock_list JOIN editions USING (list_date)
    WHERE company_name <> '' AND industry <> '' AND symbol <> '' AND series <> '' AND isin_code <> ''
    QUALIFY row_number() OVER (PARTITION BY symbol, list_date ORDER BY row_id) = 1
), runs AS (
    SELECT *,
           edition - row_number() OVER (PARTITION BY symbol, company_name, industry, series, isin_code
                                        ORDER BY edition) AS run
    FROM listed
)
SELECT symbol, min(list_date) AS valid_from, last(next_date ORDER BY edition) AS valid_to,
       row_number() OVER (PARTITION BY symbol ORDER BY min(list_date))::INT AS version,
       company_name, industry, series, isin_code
FROM runs GROUP BY symbol, company_name, industry, series, isin_code, run
