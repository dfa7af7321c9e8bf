-- Price files parsed line by line: symbol from the file name, the local date written in the
-- timestamp, prices rounded to 4 places, whole volumes; error bodies and header-only files give no rows.
WITH lines AS (
    SELECT payload_id, file_name, fetched_at, body,
           list_filter(list_transform(string_split(body, chr(10)), lambda l: regexp_replace(l, '\r$', '')),
                       lambda l: trim(l) <> '') AS ls
    FROM price_payloads
),
accepted AS (
    SELECT * FROM lines
    WHERE NOT regexp_matches(body, '^\s*[{<]') AND len(ls) >= 2
),
data AS (
    SELECT payload_id, fetched_at, file_name, unnest(ls[2:]) AS line, unnest(range(1, len(ls))) AS line_no
    FROM accepted
),
fields AS (
    SELECT payload_id, fetched_at, file_name, line_no, string_split(line, ',') AS f FROM data
)
SELECT payload_id,
       CAST(line_no AS INTEGER) AS line_no,
       nullif(regexp_extract(file_name, '^[^_]*_(.*)\.csv$', 1), '') AS symbol,
       TRY_CAST(substr(f[1], 1, 10) AS DATE) AS trade_date,
       CAST(round(TRY_CAST(trim(f[2]) AS DECIMAL(38, 18)), 4) AS DECIMAL(12, 4)) AS open_price,
       CAST(round(TRY_CAST(trim(f[3]) AS DECIMAL(38, 18)), 4) AS DECIMAL(12, 4)) AS high_price,
       CAST(round(TRY_CAST(trim(f[4]) AS DECIMAL(38, 18)), 4) AS DECIMAL(12, 4)) AS low_price,
       CAST(round(TRY_CAST(trim(f[5]) AS DECIMAL(38, 18)), 4) AS DECIMAL(12, 4)) AS close_price,
       CASE WHEN TRY_CAST(trim(f[6]) AS DECIMAL(38, 6)) = floor(TRY_CAST(trim(f[6]) AS DECIMAL(38, 6)))
            THEN CAST(TRY_CAST(trim(f[6]) AS DECIMAL(38, 6)) AS BIGINT) END AS volume,
       fetched_at
FROM fields
