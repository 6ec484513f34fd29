SELECT
    event_id, session_id, user_email, directory_device_id, event_time, event_type, url, received_at,
    count(*) OVER copies AS copy_count,
    max(received_at) OVER copies AS last_received_at
FROM accepted_events
WINDOW copies AS (
    PARTITION BY session_id, user_email, directory_device_id, event_time, event_type,
        if(event_time IS NULL, event_id, NULL))
QUALIFY row_number() OVER (copies ORDER BY received_at, event_id) = 1
