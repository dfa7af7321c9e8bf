-- close * volume rounded half away from zero to 2 places.
WITH history AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts, delivery_id, line_no) AS rn
        FROM price_rows WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    ) ranked WHERE rn = 1
)
SELECT symbol, trade_date,
       CAST(CAST(sign(v) * ((abs(v) + 50) // 100) AS DECIMAL(36, 0)) * 0.01 AS DECIMAL(20, 2)) AS traded_value
FROM (
    SELECT symbol, trade_date, CAST(close_price * 10000 AS HUGEINT) * CAST(volume AS HUGEINT) AS v
    FROM history
    WHERE open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
      AND close_price IS NOT NULL AND volume IS NOT NULL
) t
