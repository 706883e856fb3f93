-- uses: route_links
WITH RECURSIVE locations AS MATERIALIZED (
    SELECT location_name, CAST(sum(inbound) AS BIGINT) AS inbound_trips, CAST(sum(outbound) AS BIGINT) AS outbound_trips
    FROM (SELECT unnest([origin, destination]) AS location_name, unnest([0, trips]) AS inbound,
        unnest([trips, 0]) AS outbound FROM route_links)
    GROUP BY location_name
), scores AS (
    SELECT 0 AS step, *, 1 / count(*) OVER () AS score FROM locations
    UNION ALL
    SELECT step + 1, location_name, inbound_trips, outbound_trips,
           (0.15 + 0.85 * sum(if(outbound_trips = 0, score, 0)) OVER ()) / count(*)
               OVER () + 0.85 * coalesce(received, 0)
    FROM scores
    LEFT JOIN (
        SELECT destination AS location_name, sum(score * trips / outbound_trips) AS received
        FROM scores JOIN route_links ON origin = location_name
        GROUP BY destination
    ) USING (location_name)
    WHERE step < 20
)
SELECT * EXCLUDE (step) FROM scores WHERE step = 20
