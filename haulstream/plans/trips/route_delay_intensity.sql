-- uses: typed_trips
SELECT CAST(row_number() OVER ranking AS INTEGER) AS rank_no, *
FROM (
    SELECT origin, destination, count(*) AS total_trips, count(*) FILTER (delayed) AS delayed_trips,
           delayed_trips / total_trips * 100 AS delay_intensity_percentage, avg(distance) AS average_distance
    FROM typed_trips
    GROUP BY origin, destination
)
WINDOW ranking AS (ORDER BY delay_intensity_percentage DESC, origin NULLS FIRST, destination NULLS FIRST)
QUALIFY rank_no <= 100
