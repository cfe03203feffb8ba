-- uses: archive_days
WITH actions AS (
    SELECT * FROM corporate_actions
    WHERE (kind = 'split' AND isfinite(ratio) AND ratio > 0) OR (kind = 'dividend' AND isfinite(amount) AND amount > 0)
    QUALIFY row_number() OVER (PARTITION BY symbol, kind, ex_date ORDER BY action_id DESC) = 1
), factors AS (
    SELECT symbol, ex_date, CASE WHEN kind = 'split' THEN ratio END AS shares,
           CASE WHEN kind = 'split' THEN 1 / ratio
                ELSE 1 - amount / (SELECT arg_max(close, date) FROM archive_days d
                                   WHERE d.symbol = a.symbol AND d.date < a.ex_date) END AS factor
    FROM actions a
)
SELECT d.symbol, date, d.close::FLOAT AS close, coalesce(product(factor), 1) AS price_factor,
       open * price_factor AS adjusted_open, high * price_factor AS adjusted_high,
       low * price_factor AS adjusted_low, d.close * price_factor AS adjusted_close,
       volume * coalesce(product(shares), 1) AS adjusted_volume
FROM archive_days d LEFT JOIN factors f ON f.symbol = d.symbol AND ex_date > date AND factor > 0
GROUP BY d.symbol, date, open, high, low, d.close, volume
