-- uses: typed_trips
SELECT grouping(start_month) = 1 AS all_months, grouping(markettype) = 1 AS all_markets,
       grouping(supplierid) = 1 AS all_suppliers,
       start_month, markettype, supplierid, count(*) AS total_trips, count(*) FILTER (delayed) AS delayed_trips,
       delayed_trips / total_trips * 100 AS delay_pct, avg(distance) AS avg_distance
FROM (SELECT *, CAST(date_trunc('month', trip_start_date_at) AS DATE) AS start_month FROM typed_trips)
GROUP BY CUBE (start_month, markettype, supplierid)
HAVING total_trips > 0
