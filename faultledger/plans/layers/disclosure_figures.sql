SELECT edb, disc_yr, feeder_id,
    max(amount) FILTER (measure = 'customers') AS customers,
    max(amount) FILTER (measure = 'line_km') AS line_km,
    max(amount) FILTER (measure = 'asset_age_years') AS asset_age_years,
    max(amount) FILTER (measure = 'vegetation_spend') AS vegetation_spend,
    max(amount) FILTER (measure = 'renewal_spend') AS renewal_spend
FROM figures
WHERE measure IN ('customers', 'line_km', 'asset_age_years', 'vegetation_spend', 'renewal_spend')
GROUP BY edb, disc_yr, feeder_id
