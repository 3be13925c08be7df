WITH dim AS (SELECT DISTINCT customer_id, customer_name, segment, country, city, state, postal_code, region FROM raw_sales)
SELECT DISTINCT 'segment' AS domain, segment AS value FROM dim
WHERE segment IS NULL OR segment NOT IN (SELECT value FROM domain_values WHERE domain = 'segment')
UNION ALL
SELECT DISTINCT 'region', region FROM dim
WHERE region IS NULL OR region NOT IN (SELECT value FROM domain_values WHERE domain = 'region')
