-- Staged rows stored after a later trading day of the same symbol.
WITH history AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts, delivery_id, line_no) AS rn
        FROM price_rows WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    ) ranked WHERE rn = 1
)
SELECT a.symbol, a.trade_date, a.load_ts, min(b.load_ts) AS first_later_load_ts
FROM history a JOIN history b ON a.symbol = b.symbol AND b.trade_date > a.trade_date
GROUP BY a.symbol, a.trade_date, a.load_ts
HAVING min(b.load_ts) < a.load_ts
