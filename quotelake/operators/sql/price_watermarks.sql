-- Latest stored date per symbol and the next date to fetch, as of 2027-01-01; profile-only
-- symbols of the latest snapshot need a full load.
WITH history AS (
    SELECT symbol, max(trade_date) AS last_date
    FROM price_rows WHERE symbol IS NOT NULL AND trade_date IS NOT NULL GROUP BY symbol
),
known AS (
    SELECT DISTINCT symbol FROM company_profiles
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM company_profiles) AND symbol IS NOT NULL
)
SELECT coalesce(h.symbol, k.symbol) AS symbol, h.last_date,
       CAST(h.last_date + INTERVAL 1 DAY AS DATE) AS next_start,
       coalesce(h.last_date < DATE '2027-01-01', true) AS is_stale
FROM history h FULL OUTER JOIN known k ON h.symbol = k.symbol
