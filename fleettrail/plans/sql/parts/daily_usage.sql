-- Reads the relations `activity` and `sessions`.
SELECT
    timezone('UTC', a.event_time)::DATE AS usage_date,
    a.directory_device_id,
    max(s.device_serial) AS device_serial,
    count(DISTINCT a.user_email) AS user_count,
    count(DISTINCT a.session_id) AS session_count,
    count(*) FILTER (a.event_type = 'NAVIGATION') AS navigation_count,
    count(*) FILTER (a.event_type = 'DOWNLOAD') AS download_count,
    min(a.event_time) AS first_seen,
    max(a.event_time) AS last_seen
FROM activity a LEFT JOIN sessions s USING (session_id)
GROUP BY ALL
