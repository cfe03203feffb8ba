-- uses: archive_days
WITH splits AS (
    SELECT symbol, ex_date, arg_max(ratio, action_id) AS ratio
    FROM corporate_actions WHERE kind = 'split' AND isfinite(ratio) AND ratio > 0 GROUP BY ALL
), nights AS (
    SELECT symbol, date, lag(date) OVER history AS eve, lag(close::DOUBLE) OVER history / open AS implied_ratio
    FROM archive_days WINDOW history AS (PARTITION BY symbol ORDER BY date) QUALIFY eve IS NOT NULL
)
SELECT n.symbol, date, product(ratio) AS announced_ratio, implied_ratio,
       CASE WHEN implied_ratio / announced_ratio BETWEEN 0.8 AND 1.25 THEN 'confirmed'
            WHEN announced_ratio IS NOT NULL THEN 'contradicted'
            WHEN implied_ratio >= 1.8 OR implied_ratio <= 1 / 1.8 THEN 'unannounced' END AS status
FROM nights n LEFT JOIN splits s ON s.symbol = n.symbol AND ex_date > eve AND ex_date <= date
GROUP BY n.symbol, date, implied_ratio HAVING status IS NOT NULL
UNION ALL
SELECT symbol, ex_date, ratio, NULL, 'unverifiable' FROM splits s
WHERE NOT EXISTS (FROM nights n WHERE n.symbol = s.symbol AND ex_date > eve AND ex_date <= date)
