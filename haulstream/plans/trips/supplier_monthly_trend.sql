-- uses: typed_trips
WITH months AS (
    SELECT supplierid, CAST(date_trunc('month', trip_start_date_at) AS DATE) AS start_month, count(*) AS total_trips,
           count(*) FILTER (delayed) AS delayed_trips, delayed_trips / total_trips * 100 AS delay_pct
    FROM typed_trips
    WHERE trip_start_date_at IS NOT NULL
    GROUP BY supplierid, start_month
)
SELECT this.*, max(recent.delay_pct) FILTER (date_diff('month', recent.start_month, this.start_month) = 1)
           AS previous_pct,
       sum(recent.delayed_trips) / sum(recent.total_trips) * 100 AS three_month_pct
FROM months AS this
JOIN months AS recent
  ON recent.supplierid IS NOT DISTINCT FROM this.supplierid
      AND date_diff('month', recent.start_month, this.start_month) BETWEEN 0 AND 2
GROUP BY ALL
