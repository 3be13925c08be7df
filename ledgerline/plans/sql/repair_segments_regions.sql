WITH allowed AS (SELECT domain, value, lower(trim(value, ' ')) AS plain FROM domain_values),
respelled AS (
    SELECT r.*,
        r.segment IN (SELECT value FROM allowed WHERE domain = 'segment') AS segment_kept,
        r.region IN (SELECT value FROM allowed WHERE domain = 'region') AS region_kept,
        (SELECT min(value) FROM allowed WHERE domain = 'segment' AND plain = lower(trim(r.segment, ' '))) AS segment_respelled,
        (SELECT min(value) FROM allowed WHERE domain = 'region' AND plain = lower(trim(r.region, ' '))) AS region_respelled
    FROM raw_sales r),
known AS (
    SELECT *, CASE WHEN segment_kept THEN segment ELSE segment_respelled END AS new_segment,
        CASE WHEN region_kept THEN region ELSE region_respelled END AS new_region
    FROM respelled),
of_customer AS (
    SELECT customer_id, new_segment AS usual_segment FROM known WHERE new_segment IS NOT NULL GROUP BY customer_id, new_segment
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, new_segment) = 1),
of_state AS (
    SELECT state, new_region AS usual_region FROM known WHERE new_region IS NOT NULL GROUP BY state, new_region
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, new_region) = 1)
SELECT order_id, product_id, coalesce(new_segment, usual_segment) AS segment,
    CASE WHEN segment_kept THEN 'kept' WHEN new_segment IS NOT NULL THEN 'respelled' WHEN usual_segment IS NOT NULL THEN 'inferred' ELSE 'open' END AS segment_repair,
    coalesce(new_region, usual_region) AS region,
    CASE WHEN region_kept THEN 'kept' WHEN new_region IS NOT NULL THEN 'respelled' WHEN usual_region IS NOT NULL THEN 'inferred' ELSE 'open' END AS region_repair
FROM known LEFT JOIN of_customer USING (customer_id) LEFT JOIN of_state USING (state)
