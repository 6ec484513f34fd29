SELECT
    user_email, directory_device_id,
    max(device_serial) AS device_serial,
    min(session_start_time) AS first_seen,
    max(last_seen) AS last_seen,
    count(*) AS session_count,
    count(DISTINCT internal_ip) AS internal_ip_count,
    count(DISTINCT public_ip) AS public_ip_count
FROM stored_sessions
GROUP BY ALL
