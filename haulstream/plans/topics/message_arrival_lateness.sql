SELECT CAST(arrived_at AS DATE) AS arrival_date, count(*) AS message_count, count(*) FILTER (late > 0) AS late_count,
       count(*) FILTER (late > 60) AS over_minute, count(*) FILTER (late > 3600) AS over_hour,
       count(*) FILTER (late > 86400) AS over_day, greatest(max(late), 0) AS max_late_seconds
FROM (
    SELECT arrived_at, (epoch_us(max(msg_time) OVER earlier) - epoch_us(msg_time)) / 1e6 AS late
    FROM (SELECT DISTINCT * FROM rollout_messages)
    WINDOW earlier AS (ORDER BY arrived_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
GROUP BY ALL
