WITH signals AS (
    SELECT symbol, cross_date, close_at_cross, 'buy' AS kind FROM @golden_cross WHERE close_at_cross <> 0
    UNION ALL
    SELECT symbol, cross_date, close_at_cross, 'sell' FROM @death_cross WHERE close_at_cross <> 0
),
entries AS (
    SELECT g.* FROM signals g
    WHERE kind = 'buy' AND NOT EXISTS (
        -- An earlier purchase that nothing has sold since.
        FROM signals e WHERE e.symbol = g.symbol AND e.kind = 'buy' AND e.cross_date < g.cross_date AND NOT EXISTS (
            FROM signals d WHERE d.symbol = g.symbol AND d.kind = 'sell' AND d.cross_date > e.cross_date AND d.cross_date < g.cross_date))
),
sales AS (
    SELECT e.symbol, e.cross_date AS entry_date, min(d.cross_date) AS sold, arg_min(d.close_at_cross, d.cross_date) AS price
    FROM entries e JOIN signals d ON d.symbol = e.symbol AND d.kind = 'sell' AND d.cross_date > e.cross_date
    GROUP BY ALL
),
last_quotes AS (
    SELECT symbol, max(full_date) AS full_date, arg_max(close_price, full_date) AS close_price
    FROM @denormalized_quotes WHERE is_current = 'Y' AND close_price <> 0
    GROUP BY symbol
),
trades AS (
    SELECT e.symbol, e.cross_date AS entry_date, e.close_at_cross AS entry_price,
        coalesce(s.sold, q.full_date) AS exit_date, coalesce(s.price, q.close_price) AS exit_price, s.sold IS NULL AS is_open
    FROM entries e JOIN last_quotes q USING (symbol) LEFT JOIN sales s ON s.symbol = e.symbol AND s.entry_date = e.cross_date
)
SELECT *, (exit_date - entry_date)::INT AS holding_days,
    -- Prices have 4 places, so this whole-number division rounds exactly.
    (sign(exit_price - entry_price) * ((abs(exit_price - entry_price) * 10000)::HUGEINT * 20000 // (entry_price * 10000)::HUGEINT + 1) // 2)::DECIMAL(20,0) / 100 AS trade_return_pct
FROM trades
