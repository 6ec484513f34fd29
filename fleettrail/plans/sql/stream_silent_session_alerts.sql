SELECT event_id, session_id, received_at AS silent_since, user_email, directory_device_id
FROM accepted_events
WHERE session_id IS NOT NULL
WINDOW in_order AS (PARTITION BY session_id ORDER BY received_at, event_id)
QUALIFY count(*) FILTER (event_type IN ('LOGOUT', 'SESSION_END')) OVER in_order = 0
    AND coalesce(lead(received_at) OVER in_order, (SELECT max(received_at) FROM accepted_events))
        > received_at + INTERVAL 20 MINUTE
