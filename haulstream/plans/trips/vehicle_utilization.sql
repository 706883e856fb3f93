-- uses: completed_trips
WITH events AS (
    SELECT vehicle_no, unnest([start_time, end_time]) AS moment, unnest([1, -1]) AS change
    FROM completed_trips
    WHERE vehicle_no IS NOT NULL
), stretches AS (
    SELECT vehicle_no, sum(sum(change)) OVER timeline > 0 AS busy,
           date_diff('microsecond', moment, lead(moment) OVER timeline) AS micros
    FROM events
    GROUP BY vehicle_no, moment
    WINDOW timeline AS (PARTITION BY vehicle_no ORDER BY moment)
)
SELECT vehicle_no, count(*) FILTER (NOT busy) AS spell_count, sum(micros) FILTER (busy) / 3600e6 AS busy_hours,
       max(micros) FILTER (NOT busy) / 3600e6 AS longest_idle_hours,
       sum(micros) FILTER (busy) / sum(micros) * 100 AS utilization_pct
FROM stretches
GROUP BY vehicle_no
