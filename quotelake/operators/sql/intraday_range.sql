-- High minus low of each staged day.
WITH history AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts, delivery_id, line_no) AS rn
        FROM price_rows WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    ) ranked WHERE rn = 1
)
SELECT symbol, trade_date, CAST(high_price - low_price AS DECIMAL(12, 4)) AS intraday_range
FROM history
WHERE open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
  AND close_price IS NOT NULL AND volume IS NOT NULL
