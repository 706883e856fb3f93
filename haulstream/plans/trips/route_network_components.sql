-- uses: route_links
WITH RECURSIVE neighbours AS MATERIALIZED (
    SELECT unnest([origin, destination]) AS here, unnest([destination, origin]) AS there FROM route_links
), reached AS (
    SELECT here AS location_name, here FROM neighbours
    UNION
    SELECT location_name, there FROM reached JOIN neighbours USING (here)
)
SELECT location_name, min(here) AS network_name, count(*) AS network_size, CAST(sum(trips) AS BIGINT) AS network_trips
FROM reached LEFT JOIN (SELECT origin AS here, sum(trips) AS trips FROM route_links GROUP BY origin) USING (here)
GROUP BY location_name
