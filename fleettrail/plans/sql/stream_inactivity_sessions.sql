WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER (
        PARTITION BY directory_device_id ORDER BY event_time) + INTERVAL 20 MINUTE AS opens
    FROM accepted_events
    WHERE event_time IS NOT NULL AND ${has_device}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (
        PARTITION BY directory_device_id ORDER BY event_time) AS run
    FROM gaps
)
SELECT
    directory_device_id,
    min(event_time) AS start_time,
    max(event_time) AS last_time,
    count(*) AS event_count
FROM numbered
GROUP BY directory_device_id, run
