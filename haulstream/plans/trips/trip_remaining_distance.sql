-- uses: typed_trips
SELECT row_id, bookingid, km[1] AS remaining_km, km[2] AS covered_km,
       km[2] / nullif(km[1] + km[2], 0) * 100 AS progress_pct
FROM (
    SELECT *, [2 * 6371 * asin(sqrt(sin(radians(site[1] - here[1]) / 2) ^ 2
                   + cos(radians(site[1])) * cos(radians(here[1])) * sin(radians(site[2] - here[2]) / 2) ^ 2))
               FOR site IN [des_lat_lon_point, org_lat_lon_point]] AS km
    FROM typed_trips
    WHERE actual_eta IS NULL AND here IS NOT NULL AND des_lat_lon_point IS NOT NULL
)
