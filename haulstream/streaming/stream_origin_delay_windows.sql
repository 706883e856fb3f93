-- uses: consumed_trips
SELECT origin_location AS origin, window_start, window_start + INTERVAL 24 HOURS AS window_end,
       count(*) AS report_count,
       count(*) FILTER (status = 'Delayed') AS delayed_reports, delayed_reports / report_count * 100 AS delay_pct
FROM (SELECT *, time_bucket(INTERVAL 6 HOURS, msg_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM consumed_trips)
GROUP BY origin, window_start
