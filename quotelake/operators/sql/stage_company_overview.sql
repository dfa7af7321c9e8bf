-- Latest profile snapshot typed as the staged overview.
SELECT nullif(symbol, '') AS symbol, nullif(company_name, '') AS company_name, nullif(exchange, '') AS exchange,
       nullif(sector, '') AS sector, nullif(industry, '') AS industry, nullif(country, '') AS country,
       CASE WHEN regexp_full_match(regexp_replace(market_cap, '\.0$', ''), '[0-9]{1,20}')
            THEN CAST(regexp_replace(market_cap, '\.0$', '') AS DECIMAL(20, 0)) END AS market_cap,
       nullif(description, '') AS description,
       fetched_at AS load_ts
FROM company_profiles
WHERE snapshot_date = (SELECT max(snapshot_date) FROM company_profiles)
