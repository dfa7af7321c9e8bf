-- Staged rows with a NULL price or volume.
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, load_ts, source_name, delivery_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts, delivery_id, line_no) AS rn
    FROM price_rows WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
) ranked
WHERE rn = 1 AND (open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL OR volume IS NULL)
