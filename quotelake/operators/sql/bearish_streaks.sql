-- Runs of three or more falling closes, one match per possible start.
WITH RECURSIVE history AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, trade_date ORDER BY load_ts, delivery_id, line_no) AS rn
        FROM price_rows WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    ) ranked WHERE rn = 1
),
series AS (
    SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
           CAST(close_price * 10000 AS HUGEINT) AS c,
           CAST(lag(close_price) OVER (PARTITION BY symbol ORDER BY trade_date) * 10000 AS HUGEINT) AS p
    FROM history
    WHERE open_price IS NOT NULL AND high_price IS NOT NULL AND low_price IS NOT NULL
      AND close_price IS NOT NULL AND volume IS NOT NULL
),
measured AS (
    SELECT *,
           count(*) OVER w AS n_rows,
           sum(c) OVER w AS sum_c,
           count(ret) OVER w AS n_ret,
           stddev_samp(ret) OVER w AS sd_ret
    FROM (
        SELECT *, CASE WHEN p <> 0 THEN CAST(100 * (c - p) AS DOUBLE) / CAST(p AS DOUBLE) END AS ret FROM series
    ) s
    WINDOW w AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
snapshot_rows AS (
    SELECT snapshot_date, symbol,
           array_to_string(list_transform(regexp_extract_all(nullif(company_name, ''), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
               lambda x: CASE WHEN regexp_matches(x, '^[\p{L}\p{N}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') AS company_name,
           array_to_string(list_transform(regexp_extract_all(nullif(sector, ''), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
               lambda x: CASE WHEN regexp_matches(x, '^[\p{L}\p{N}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') AS sector,
           array_to_string(list_transform(regexp_extract_all(nullif(industry, ''), '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
               lambda x: CASE WHEN regexp_matches(x, '^[\p{L}\p{N}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') AS industry,
           count(*) OVER (PARTITION BY snapshot_date, symbol) AS copies
    FROM (SELECT snapshot_date, nullif(symbol, '') AS symbol, company_name, sector, industry FROM company_profiles) raw
    WHERE symbol IS NOT NULL
),
accepted AS (
    SELECT * FROM snapshot_rows WHERE company_name IS NOT NULL AND sector IS NOT NULL AND copies = 1
),
opened AS (
    SELECT *,
           row_number() OVER (PARTITION BY symbol ORDER BY snapshot_date) AS k,
           lag(company_name) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS prev_name,
           lag(sector) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS prev_sector,
           lag(industry) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS prev_industry
    FROM accepted
),
versions0 AS (
    SELECT symbol, company_name, sector, industry,
           CASE WHEN k = 1 THEN DATE '1900-01-01' ELSE snapshot_date END AS valid_from
    FROM opened
    WHERE k = 1 OR company_name IS DISTINCT FROM prev_name OR sector IS DISTINCT FROM prev_sector
          OR industry IS DISTINCT FROM prev_industry
),
versions AS (
    SELECT *,
           coalesce(CAST(lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) - INTERVAL 1 DAY AS DATE),
                    DATE '9999-12-31') AS valid_to,
           CASE WHEN lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) IS NULL THEN 'Y' ELSE 'N' END AS is_current
    FROM versions0
),
facts AS (
    SELECT m.*, v.company_name, v.sector, v.industry, v.is_current, v.valid_from,
           row_number() OVER (PARTITION BY m.symbol, v.valid_from ORDER BY m.trade_date) AS seq
    FROM measured m JOIN versions v ON m.symbol = v.symbol AND m.trade_date BETWEEN v.valid_from AND v.valid_to
),
ema AS (
    SELECT symbol, valid_from, seq, CAST(close_price AS DOUBLE) AS e FROM facts WHERE seq = 1
    UNION ALL
    SELECT f.symbol, f.valid_from, f.seq, (2.0 / 21) * CAST(f.close_price AS DOUBLE) + (1 - 2.0 / 21) * ema.e
    FROM ema JOIN facts f ON f.symbol = ema.symbol AND f.valid_from = ema.valid_from AND f.seq = ema.seq + 1
),
star AS (
    SELECT f.symbol, f.company_name, f.sector, f.industry, f.is_current, f.valid_from,
           f.trade_date AS full_date,
           CAST(year(f.trade_date) AS INTEGER) AS year_num,
           CAST(quarter(f.trade_date) AS INTEGER) AS quarter_num,
           CAST(month(f.trade_date) AS INTEGER) AS month_num,
           f.open_price, f.close_price, f.volume,
           CAST(CAST(sign(f.c * f.volume) * ((abs(f.c * f.volume) + 50) // 100) AS DECIMAL(36, 0)) * 0.01 AS DECIMAL(20, 2))
               AS traded_value,
           CAST(CAST(CASE WHEN f.p IS NULL OR f.p = 0 THEN NULL
                 ELSE sign(1000000 * (f.c - f.p)) * sign(f.p) * ((2 * abs(1000000 * (f.c - f.p)) + abs(f.p)) // (2 * abs(f.p)))
            END AS DECIMAL(36, 0)) * 0.0001 AS DECIMAL(10, 4)) AS daily_return_pct,
           CAST(CAST(CASE WHEN f.n_rows = 20 THEN sign(f.sum_c) * ((2 * abs(f.sum_c) + 20) // 40) END AS DECIMAL(36, 0))
               * 0.0001 AS DECIMAL(12, 4)) AS sma_20,
           CAST(round(CAST(CAST(e.e AS VARCHAR) AS DECIMAL(38, 12)), 4) AS DECIMAL(12, 4)) AS ema_20,
           CAST(CASE WHEN f.n_rows = 20 THEN
                    CASE WHEN f.n_ret = 1 THEN 0 ELSE round(CAST(CAST(f.sd_ret AS VARCHAR) AS DECIMAL(38, 12)), 4) END
                END AS DECIMAL(10, 4)) AS volatility_20
    FROM facts f JOIN ema e ON e.symbol = f.symbol AND e.valid_from = f.valid_from AND e.seq = f.seq
)
, classified AS (
    SELECT symbol, full_date, close_price,
           CASE WHEN prev IS NULL THEN NULL WHEN close_price > prev THEN 1 WHEN close_price < prev THEN -1 ELSE 0 END AS dir
    FROM (SELECT *, lag(close_price) OVER (PARTITION BY symbol ORDER BY full_date) AS prev FROM star WHERE is_current = 'Y') s
),
numbered AS (
    SELECT *, sum(chg) OVER (PARTITION BY symbol ORDER BY full_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
    FROM (SELECT *, CASE WHEN dir IS NOT DISTINCT FROM lag(dir) OVER (PARTITION BY symbol ORDER BY full_date) THEN 0 ELSE 1 END AS chg
          FROM classified) c
),
runs AS (
    SELECT symbol, run_id, any_value(dir) AS dir, count(*) AS run_len, max(full_date) AS run_end,
           arg_max(close_price, full_date) AS run_end_price, min(full_date) AS run_start
    FROM numbered GROUP BY symbol, run_id
),
rowsleft AS (
    SELECT n.*, r.run_len, r.run_end, r.run_end_price,
           r.run_len - row_number() OVER (PARTITION BY n.symbol, n.run_id ORDER BY n.full_date) + 1 AS rows_left
    FROM numbered n JOIN runs r USING (symbol, run_id)
)

SELECT symbol, full_date AS start_date, run_end AS end_date, CAST(rows_left AS INTEGER) AS streak_days,
       close_price AS start_price, run_end_price AS end_price,
       CASE WHEN CAST(close_price * 10000 AS HUGEINT) <> 0 THEN CAST(CAST((sign((10000 * (CAST(run_end_price * 10000 AS HUGEINT) - CAST(close_price * 10000 AS HUGEINT)))) * sign(CAST(close_price * 10000 AS HUGEINT)) * ((2 * abs((10000 * (CAST(run_end_price * 10000 AS HUGEINT) - CAST(close_price * 10000 AS HUGEINT)))) + abs(CAST(close_price * 10000 AS HUGEINT))) // (2 * abs(CAST(close_price * 10000 AS HUGEINT))))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(10, 2)) END AS streak_loss_pct
FROM rowsleft WHERE dir = -1 AND rows_left >= 3
