SELECT
    lower(rtrim(s.user_email, ' ')) AS user_email,
    lower(rtrim(s.directory_device_id, ' ')) AS directory_device_id,
    max(lower(rtrim(s.device_serial, ' '))) AS device_serial,
    min(session_start_time) AS first_seen,
    max(last_seen) AS last_seen,
    count(*) AS session_count,
    count(DISTINCT lower(rtrim(internal_ip, ' '))) AS internal_ip_count,
    count(DISTINCT lower(rtrim(public_ip, ' '))) AS public_ip_count,
    count(DISTINCT s.user_email) AS spelling_count
FROM stored_sessions s
GROUP BY 1, 2
