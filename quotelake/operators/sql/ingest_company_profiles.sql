-- Profile objects whose whole text is one JSON object with a non-empty text Symbol;
-- the eight fields as sent, JSON null and empty text as NULL.
SELECT payload_id,
       nullif(json_extract_string(body, '$.Symbol'), '') AS symbol,
       nullif(json_extract_string(body, '$.Name'), '') AS company_name,
       nullif(json_extract_string(body, '$.Exchange'), '') AS exchange,
       nullif(json_extract_string(body, '$.Sector'), '') AS sector,
       nullif(json_extract_string(body, '$.Industry'), '') AS industry,
       nullif(json_extract_string(body, '$.Country'), '') AS country,
       nullif(json_extract_string(body, '$.MarketCapitalization'), '') AS market_cap,
       nullif(json_extract_string(body, '$.Description'), '') AS description,
       fetched_at
FROM profile_payloads
WHERE CASE WHEN json_valid(body) THEN coalesce(json_type(body) = 'OBJECT'
      AND json_type(body, '$.Symbol') = 'VARCHAR' AND json_extract_string(body, '$.Symbol') <> '', false)
      ELSE false END
