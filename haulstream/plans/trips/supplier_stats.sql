-- uses: typed_trips
SELECT CAST(row_number() OVER (ORDER BY avg(distance) DESC NULLS LAST, supplierid NULLS FIRST) AS INTEGER) AS rank_no,
       supplierid, avg(distance) AS avg_distance, count(*) AS total_trips, count(*) FILTER (delayed) AS delayed_count
FROM typed_trips
GROUP BY supplierid
QUALIFY rank_no <= 100
