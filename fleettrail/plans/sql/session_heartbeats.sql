SELECT
    event_id, session_id,
    coalesce(directory_device_id, 'unknown') AS directory_device_id,
    user_email,
    coalesce(event_time, received_at) AS heartbeat_time,
    internal_ip,
    azure_client_ip AS public_ip,
    received_at AS created_at
FROM accepted_events
WHERE event_type = 'HEARTBEAT' AND session_id IS NOT NULL
