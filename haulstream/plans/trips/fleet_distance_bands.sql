-- uses: typed_trips
SELECT coalesce(markettype, 'Unknown') AS market_type,
       if(distance >= 0, floor(distance / 250) * 250, NULL) AS band_from_km,
       count(*) AS trip_count, count(*) FILTER (delayed) AS delayed_trips,
       trip_count / sum(trip_count) OVER (PARTITION BY market_type) * 100 AS share_pct
FROM typed_trips
GROUP BY market_type, band_from_km
