-- Mean of the last 20 staged closes, exact, rounded half away from zero to 4 places.
WITH history AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts, delivery_id, line_no) AS rn
        FROM price_rows WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    ) ranked WHERE rn = 1
),
framed AS (
    SELECT symbol, trade_date,
           sum(CAST(close_price * 10000 AS HUGEINT)) OVER w AS s,
           count(*) OVER w AS n
    FROM history
    WHERE open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
      AND close_price IS NOT NULL AND volume IS NOT NULL
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, trade_date,
       CAST(CASE WHEN n = 20 THEN sign(s) * ((2 * abs(s) + 20) // 40) END * 0.0001 AS DECIMAL(12, 4)) AS sma_20
FROM framed
