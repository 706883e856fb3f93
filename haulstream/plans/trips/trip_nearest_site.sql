-- uses: typed_trips
WITH sites AS (
    SELECT origin AS site_name, org_lat_lon_point AS site FROM typed_trips
    UNION
    SELECT destination, des_lat_lon_point FROM typed_trips
), nearest AS (
    -- Points within 5 km are less than 0.05 degrees of latitude apart.
    SELECT row_id, site_name, 2 * 6371 * asin(sqrt(sin(radians(site[1] - here[1]) / 2) ^ 2
               + cos(radians(site[1])) * cos(radians(here[1])) * sin(radians(site[2] - here[2]) / 2) ^ 2)) AS site_km
    FROM typed_trips JOIN sites ON site[1] BETWEEN here[1] - 0.05 AND here[1] + 0.05
    WHERE site_name IS NOT NULL AND site_km <= 5
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY site_km, site_name) = 1
)
SELECT row_id, site_name, site_km FROM typed_trips LEFT JOIN nearest USING (row_id) WHERE here IS NOT NULL
