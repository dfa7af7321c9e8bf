-- Latest overview rows normalised into dimension attributes: title case, upper-case exchange,
-- USA as the default country and the least index sub-industry of the symbol.
WITH overview AS (
    SELECT nullif(symbol, '') AS symbol, nullif(company_name, '') AS company_name, nullif(exchange, '') AS exchange,
           nullif(sector, '') AS sector, nullif(industry, '') AS industry, nullif(country, '') AS country
    FROM company_profiles
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM company_profiles)
),
members AS (
    SELECT nullif(symbol, '') AS symbol, min(nullif(gics_sub_industry, '')) AS sub_industry
    FROM index_members WHERE nullif(symbol, '') IS NOT NULL GROUP BY 1
)
SELECT o.symbol,
       array_to_string(list_transform(regexp_extract_all(o.company_name, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
           lambda x: CASE WHEN regexp_matches(x, '^[\p{L}\p{N}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') AS company_name,
       upper(o.exchange) AS exchange,
       array_to_string(list_transform(regexp_extract_all(o.sector, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
           lambda x: CASE WHEN regexp_matches(x, '^[\p{L}\p{N}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') AS sector,
       array_to_string(list_transform(regexp_extract_all(o.industry, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
           lambda x: CASE WHEN regexp_matches(x, '^[\p{L}\p{N}]') THEN upper(x[1]) || lower(x[2:]) ELSE x END), '') AS industry,
       m.sub_industry,
       coalesce(o.country, 'USA') AS country
FROM overview o LEFT JOIN members m ON o.symbol = m.symbol
WHERE o.symbol IS NOT NULL
