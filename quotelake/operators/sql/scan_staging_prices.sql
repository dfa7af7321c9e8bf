-- Staged history newest first.
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts, delivery_id, line_no) AS rn
    FROM price_rows
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
) ranked
WHERE rn = 1
ORDER BY trade_date DESC, symbol
