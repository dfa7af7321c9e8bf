WITH h AS (SELECT symbol, trade_date FROM @merge_price_history),
days AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS n
    FROM (SELECT DISTINCT trade_date FROM h WHERE isodow(trade_date) < 6)
),
spans AS (SELECT symbol, min(trade_date) AS first_day, max(trade_date) AS last_day FROM h GROUP BY symbol),
due AS (SELECT symbol, trade_date, n FROM spans JOIN days ON trade_date BETWEEN first_day AND last_day),
missed AS (
    SELECT symbol, trade_date, n - row_number() OVER (PARTITION BY symbol ORDER BY n) AS run
    FROM due ANTI JOIN h USING (symbol, trade_date)
)
SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM missed
GROUP BY symbol, run
