-- Daily percent change against the previous staged close, rounded half away from zero
-- to 4 places in exact integer arithmetic (prices as whole units of 0.0001).
WITH history AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts, delivery_id, line_no) AS rn
        FROM price_rows WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    ) ranked WHERE rn = 1
),
series AS (
    SELECT symbol, trade_date,
           CAST(close_price * 10000 AS HUGEINT) AS c,
           CAST(lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) * 10000 AS HUGEINT) AS p
    FROM history
    WHERE open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
      AND close_price IS NOT NULL AND volume IS NOT NULL
)
SELECT symbol, trade_date,
       CAST(CASE WHEN p IS NULL OR p = 0 THEN NULL
                 ELSE sign(1000000 * (c - p)) * sign(p) * ((2 * abs(1000000 * (c - p)) + abs(p)) // (2 * abs(p)))
            END * 0.0001 AS DECIMAL(10, 4)) AS daily_return_pct
FROM series
