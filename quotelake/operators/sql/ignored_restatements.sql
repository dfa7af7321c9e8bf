-- Distinct re-sent lines that lost to the stored row of their key and differ from it in a value.
WITH lines AS (
    SELECT DISTINCT ON (delivery_id, line_no) *
    FROM price_rows WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts, delivery_id, line_no) AS rn
        FROM price_rows WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    ) ranked WHERE rn = 1
)
SELECT l.delivery_id, l.line_no, l.symbol, l.trade_date, l.load_ts, w.close_price AS stored_close, l.close_price AS sent_close
FROM lines l JOIN winners w ON l.symbol = w.symbol AND l.trade_date = w.trade_date
WHERE NOT (l.delivery_id = w.delivery_id AND l.line_no = w.line_no)
  AND (l.open_price IS DISTINCT FROM w.open_price OR l.high_price IS DISTINCT FROM w.high_price
       OR l.low_price IS DISTINCT FROM w.low_price OR l.close_price IS DISTINCT FROM w.close_price
       OR l.volume IS DISTINCT FROM w.volume)
