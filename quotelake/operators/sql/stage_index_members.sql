-- Membership on the staging schema, empty text as NULL.
SELECT nullif(symbol, '') AS symbol, nullif(security_name, '') AS security_name, nullif(gics_sector, '') AS gics_sector,
       nullif(gics_sub_industry, '') AS gics_sub_industry, nullif(hq_location, '') AS hq_location,
       nullif(date_added, '') AS date_added, nullif(cik, '') AS cik, nullif(founded, '') AS founded, load_ts
FROM index_members
