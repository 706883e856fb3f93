-- uses: typed_trips
SELECT supplierid, count(*) AS trip_count, count(*) FILTER (ontime_flag = 'G' AND delay_flag = 'R') AS both_flags,
       count(*) FILTER (planned_eta_at IS NOT NULL AND actual_eta_at IS NOT NULL) AS timed_trips,
       count(*) FILTER (actual_eta_at > planned_eta_at AND status = 'On Time') AS late_marked_on_time,
       count(*) FILTER (actual_eta_at > planned_eta_at AND status = 'Unknown') AS late_unflagged,
       count(*) FILTER (actual_eta_at <= planned_eta_at AND status = 'Delayed') AS punctual_marked_delayed
FROM typed_trips
GROUP BY supplierid
