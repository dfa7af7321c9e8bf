-- Distinct landed symbols (NULL included) without an exactly equal symbol in the latest overview.
SELECT DISTINCT p.symbol
FROM price_rows p
WHERE NOT EXISTS (
    SELECT 1 FROM company_profiles c
    WHERE c.snapshot_date = (SELECT max(snapshot_date) FROM company_profiles)
      AND nullif(c.symbol, '') = p.symbol
)
