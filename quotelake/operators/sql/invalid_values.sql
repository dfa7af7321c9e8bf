-- Rows with a non-positive price or a negative volume.
SELECT count(*) FILTER (WHERE open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 OR volume < 0)
       AS non_positive_values
FROM price_rows
