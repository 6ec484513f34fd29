WITH spans AS (
    SELECT
        session_id, user_email, directory_device_id,
        min(event_time) AS start_time, max(event_time) AS end_time
    FROM accepted_events
    WHERE ${is_live} AND session_id IS NOT NULL AND ${has_user} AND ${has_device}
    GROUP BY ALL
)
SELECT a.*, count(*) AS overlap_count
FROM spans a
JOIN spans b ON a.user_email = b.user_email AND a.directory_device_id <> b.directory_device_id
    AND a.start_time <= b.end_time AND b.start_time <= a.end_time
GROUP BY ALL
