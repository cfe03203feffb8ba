-- uses: company_history, company_actions
WITH actions AS (
    SELECT * FROM company_actions
    WHERE (kind = 'split' AND isfinite(ratio) AND ratio > 0) OR (kind = 'dividend' AND isfinite(amount) AND amount > 0)
    QUALIFY row_number() OVER (PARTITION BY symbol, kind, ex_date ORDER BY action_id DESC) = 1
), factors AS (
    SELECT a.symbol, ex_date, if(kind = 'split', 1 / ratio, 1 - amount / close::DOUBLE) AS factor
    FROM actions a ASOF LEFT JOIN company_history d ON d.symbol = a.symbol AND ex_date > date
)
SELECT d.symbol, date, d.close::DOUBLE * coalesce(product(factor), 1) AS price
FROM company_history d LEFT JOIN factors f ON f.symbol = d.symbol AND ex_date > date AND factor > 0
GROUP BY d.symbol, date, d.close
